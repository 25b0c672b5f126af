"""Remove lines that say almost the same as an earlier line.

Lines are compared by the set of their character shingles. A MinHash signature,
cut into many short bands, brings lines together that probably share four fifths
of their shingles. In each band, lines are first paired with the first and the last
of those that agree; short bitmaps rule out most pairs for certain, the others are
checked on the exact sets, and a distributed union-find joins what was confirmed. That
settles most lines. Lines that agree in a band and are still apart are then compared
all with all, in blocks of a fixed size: a task skips what it has linked already and
returns a link for each join of two components, never the pairs themselves. Of each
component, the earliest line of all stays.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache, reduce
from itertools import pairwise
from operator import or_

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwise.llm.components import connected_components
from cartwise.sources.sinks import materialize_table, run_folder

SHINGLE = 8
BANDS = 12
BAND_ROWS = 4
SIMILARITY = 0.8
WHITE_SPACE = " \t\r\x0b\x0c"
CHARACTERS_AT_ONCE = 1 << 19
BANDS_AT_ONCE = 1 << 20
# Longs in the bitmap of a line's shingles.
MARKS = 8
# What meets in one group, in shingles, and what a line counts besides its own. This
# bounds the memory of a task and the pairs that it compares.
GROUP_SHINGLES = 1 << 20
LINE_SHINGLES = 1 << 9
# Bits of the filter for lines that met others (8 MB).
FILTER_BITS = 1 << 26


def _lines(docs: DataFrame) -> DataFrame:
    """Columns doc_id, line (number), form and id of all lines that aren't blank.
    The form, without outer white space and in lower case, is what counts."""
    split = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), F.posexplode(F.split("text", "\n")).alias("line", "form"))
    form = F.col("form")
    # A filter on the finished form would have it made twice.
    split = split.where(F.ltrim(form, F.lit(WHITE_SPACE)) != "")
    # Trimming walks through a whole line, so it is left out where it changes nothing.
    is_padded = reduce(or_, (form.startswith(space) | form.endswith(space) for space in WHITE_SPACE))
    split = split.withColumn("form", F.lower(F.when(is_padded, F.trim(form, F.lit(WHITE_SPACE))).otherwise(form)))
    return split.withColumn("id", F.xxhash64("form"))


def _shingle_hashes(forms: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all shingles, text after text, and how many each text has. A
    text that is shorter than a shingle is one shingle."""
    texts = [form.ljust(SHINGLE, "\0") for form in forms]
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    sizes = np.array([len(text) for text in texts]) - SHINGLE + 1
    hashes, span = codes, 1
    while span < SHINGLE:
        hashes = hashes[:-span] * np.uint64(0x9E3779B97F4A7C15 + 2 * span) ^ (hashes[span:] + (hashes[:-span] >> np.uint64(29)))
        span *= 2
    ends = np.cumsum(sizes + SHINGLE - 1)
    inside = np.ones(len(codes), bool)
    for k in range(1, SHINGLE):
        inside[ends - k] = False
    return hashes[inside[: len(hashes)]] * np.uint64(0xD6E8FEB86659FD93), sizes


def signatures(forms: Sequence[str]) -> np.ndarray:
    """One row of BANDS band hashes for each text."""
    hashes, sizes = _shingle_hashes(forms)
    mixed = (hashes >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum(sizes) - sizes
    rng = np.random.Generator(np.random.PCG64(11))
    bands = np.zeros((BANDS, len(forms)), np.uint64)
    for k in range(BANDS * BAND_ROWS):
        factor, mask = rng.integers(0, 1 << 32, 2, np.uint32)
        least = np.minimum.reduceat((mixed ^ mask) * (factor | np.uint32(1)), starts)
        band = k // BAND_ROWS
        bands[band] = (bands[band] ^ least) * np.uint64(0xD6E8FEB86659FD93) + np.uint64(k)
    return bands.T


def _banded(lines: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Columns id and hash: the bands of all lines, mostly once for each distinct line."""

    def emit(held: dict[int, str]) -> pa.RecordBatch:
        hashes = signatures(list(held.values())).view(np.int64).ravel()
        return pa.RecordBatch.from_arrays([pa.array(np.repeat(np.array(list(held), np.int64), BANDS)), pa.array(hashes)], ["id", "hash"])

    held: dict[int, str] = {}
    size = 0
    for batch in lines:
        for line_id, form in zip(batch["id"].to_pylist(), batch["form"].to_pylist(), strict=True):
            if line_id in held:
                continue
            held[line_id] = form
            size += len(form)
            if size >= CHARACTERS_AT_ONCE:
                yield emit(held)
                held, size = {}, 0
    if held:
        yield emit(held)


def _packed(banded: Iterator[pa.RecordBatch], portions: int) -> Iterator[pa.RecordBatch]:
    """The rows of `banded`, dealt by hash into portions. A row holds many of one portion,
    as the longs of the columns ids and hashes."""

    def pack(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        ids, hashes = (np.concatenate([batch[name].to_numpy() for batch in held]) for name in ("id", "hash"))
        portion = (hashes.view(np.uint64) % np.uint64(portions)).astype(np.int32)
        order = np.argsort(portion, kind="stable")
        portion, ids, hashes = portion[order], ids[order], hashes[order]
        starts = np.flatnonzero(np.diff(portion, prepend=-1))
        cuts = list(pairwise([*starts.tolist(), len(portion)]))
        packs = (pa.array([longs[begin:end].tobytes() for begin, end in cuts], pa.binary()) for longs in (ids, hashes))
        return pa.RecordBatch.from_arrays([pa.array(portion[starts]), *packs], ["portion", "ids", "hashes"])

    held: list[pa.RecordBatch] = []
    size = 0
    for batch in banded:
        held.append(batch)
        size += batch.num_rows
        if size >= BANDS_AT_ONCE:
            yield pack(held)
            held, size = [], 0
    if size:
        yield pack(held)


def _meet(packs: pa.Table) -> pa.Table:
    """As `_met`, within a portion."""
    ids, hashes = (np.frombuffer(b"".join(packs[name].to_pylist()), np.int64) for name in ("ids", "hashes"))
    order = np.argsort(hashes)
    ids, hashes = ids[order], hashes[order]
    starts = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
    sizes = np.diff(starts, append=len(ids))
    low, high = (np.repeat(ends.reduceat(ids, starts), sizes) for ends in (np.minimum, np.maximum))
    several = low < high
    found = pa.table({"hash": hashes[several], "id": ids[several], "low": low[several], "high": high[several]})
    return found.group_by(found.column_names).aggregate([])


def _met(rows: DataFrame, banded: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]] = iter) -> DataFrame:
    """Columns hash, id, low and high: the lines that agree in a band with others,
    and the smallest and largest id of those; each line once for a band.

    `banded` makes the bands, columns id and hash, of the batches of `rows`. They are by
    far the most rows here, so they are shuffled only once, in packs."""
    portions = 8 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    packs = rows.mapInArrow(lambda batches: _packed(banded(batches), portions), "portion int, ids binary, hashes binary")
    return packs.groupBy("portion").applyInArrow(_meet, "hash long, id long, low long, high long")


def _may_be_in(ids: DataFrame) -> Callable[[str], Column]:
    """A test on a column of ids that is true for all of `ids` and few others. It takes
    at most FILTER_BITS bits, so it can be sent to every task however many ids there are."""
    slot = F.pmod("id", F.lit(FILTER_BITS)) + 1
    parts = ids.groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    bits = np.zeros(FILTER_BITS // 8, np.uint8).reshape(-1, 4096)
    for row in parts.toLocalIterator():
        bits[row.part - 1] = np.frombuffer(row.bits, np.uint8)
    bits = bits.ravel()

    @F.pandas_udf(T.BooleanType())
    def is_set(found: pd.Series) -> pd.Series:
        at = found.to_numpy() % FILTER_BITS
        return pd.Series((bits[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool))

    return is_set


def _with_ends(met: DataFrame) -> DataFrame:
    """Pairs (a, b) of line ids that agree in a band, one being its first or last."""
    pairs = met.select(F.explode(F.array("low", "high")).alias("a"), F.col("id").alias("b")).where("a <> b")
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def bitmaps(forms: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """The number of different shingles of each text, and a row of MARKS longs: each
    shingle flips one bit. Two texts have at least as many shingles apart as bits."""
    hashes, sizes = _shingle_hashes(forms)
    text = np.repeat(np.arange(len(forms)), sizes)
    for begin, end in pairwise([0, *np.cumsum(sizes).tolist()]):
        hashes[begin:end].sort()
    new = np.append(True, (np.diff(text) != 0) | (hashes[1:] != hashes[:-1]))
    hashes, text = hashes[new], text[new]
    bits = MARKS * 64
    flips = np.bincount(text * bits + (hashes >> np.uint64(32)).astype(np.int64) % bits, minlength=len(forms) * bits)
    return np.bincount(text, minlength=len(forms)), np.packbits((flips & 1).astype(bool)).view(np.int64).reshape(-1, MARKS)


def _marked(forms: DataFrame) -> DataFrame:
    """Columns id, size and m0, m1 and so on, as in `bitmaps`."""
    names = [f"m{k}" for k in range(MARKS)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["form"].to_pylist()
            portion = np.cumsum([len(text) for text in texts]) // CHARACTERS_AT_ONCE
            cuts = [*np.flatnonzero(np.diff(portion, prepend=-1)), len(texts)]
            for begin, end in zip(cuts, cuts[1:], strict=False):
                sizes, marks = bitmaps(texts[begin:end])
                yield pa.RecordBatch.from_arrays([batch["id"][begin:end], pa.array(sizes), *map(pa.array, marks.T.copy())], ["id", "size", *names])

    return forms.select("id", "form").mapInArrow(run, ", ".join(f"{name} long" for name in ["id", "size", *names]))


# Sets of x and y shingles of which the share SIMILARITY is common differ in at most this
# share of x + y.
MOST_APART = (1 - SIMILARITY) / (1 + SIMILARITY) + 1e-9


def _likely(pairs: DataFrame, marked: DataFrame) -> DataFrame:
    """The pairs (a, b) of line ids that may be similar by their bitmaps."""
    flipped = " + ".join(f"bit_count(x.m{k} ^ y.m{k})" for k in range(MARKS))
    may_be = f"greatest(abs(x.size - y.size), {flipped}) <= {MOST_APART}D * (x.size + y.size)"
    both = pairs.join(marked.alias("x"), F.expr("a = x.id")).join(marked.alias("y"), F.expr("b = y.id"))
    return both.where(may_be).select("a", "b")


def _compare(table: pa.Table) -> pa.Table:
    """Links (a, b) that join the components of similar lines within each block."""
    table = table.sort_by([("block", "ascending"), ("id", "ascending")]).combine_chunks()
    block, ids, root, size, part = (table[name].to_numpy() for name in ("block", "id", "root", "size", "part"))
    root, forms = root.copy(), table["form"]
    marks = np.stack([table[f"m{k}"].to_numpy() for k in range(MARKS)], axis=1).view(np.uint64)
    held: dict[int, Line] = {}

    def line(row: int) -> Line:
        if ids[row] not in held:
            held[ids[row]] = Line(forms[row].as_py())
        return held[ids[row]]

    links, left, step = [], np.arange(len(ids)), 0
    while len(left):
        step += 1
        left = left[left + step < len(ids)]
        left = left[block[left] == block[left + step]]
        # Lines of one part meet in a block of their own, where part is -1.
        i = left[(root[left] != root[left + step]) & ((part[left] < 0) | (part[left] != part[left + step]))]
        most = MOST_APART * (size[i] + size[i + step])
        near = np.abs(size[i] - size[i + step]) <= most
        i, most = i[near], most[near]
        for i in i[np.bitwise_count(marks[i] ^ marks[i + step]).sum(axis=1) <= most].tolist():
            j = i + step
            if root[i] != root[j] and line(i).is_like(line(j)):
                links.append((ids[i], ids[j]))
                root[root == root[j]] = root[i]
    a, b = np.array(links, np.int64).reshape(-1, 2).T
    return pa.table({"a": a, "b": b})


def _links_apart(met: DataFrame, found: DataFrame, marked: DataFrame, forms: DataFrame) -> DataFrame:
    """Links (a, b) between similar lines that agree in a band and aren't linked in
    `found`; as many as connect what is similar."""
    spark = met.sparkSession
    rooted = met.select("hash", "id").join(found.withColumnRenamed("node", "id"), "id", "left").join(marked.select("id", "size"), "id")
    rooted = rooted.select("hash", "id", F.coalesce("root", "id").alias("root"), "size")
    weight = F.sum(F.col("size") + LINE_SHINGLES)
    mixed = rooted.groupBy("hash").agg(F.min("root").alias("low"), F.max("root").alias("high"), weight.alias("weight")).where("low < high")
    mixed = mixed.select("hash", "weight", F.expr(f"1 + weight DIV {GROUP_SHINGLES}").alias("parts"))
    mixed = materialize_table(mixed, run_folder(spark, "mixed_bands"))
    # A band that is too large for a group is cut into parts, and every two of these meet.
    total = mixed.agg(F.sum(F.col("weight") * F.col("parts"))).first()[0] or 0
    groups = max(1 + total // GROUP_SHINGLES, int(spark.conf.get("spark.sql.shuffle.partitions")))
    rows = rooted.drop("size").join(mixed, "hash").withColumn("part", F.expr("pmod(id, parts)"))
    rows = rows.withColumn("other", F.explode(F.expr("sequence(0L, parts - 1)")))
    rows = rows.withColumn("block", F.xxhash64("hash", F.least("part", "other"), F.greatest("part", "other")))
    rows = rows.withColumn("part", F.when(F.col("part") == F.col("other"), -1).otherwise(F.col("part")))
    rows = rows.select(F.pmod("block", F.lit(groups)).alias("bucket"), "block", "id", "root", "part").join(marked, "id").join(forms, "id")
    return rows.groupBy("bucket").applyInArrow(_compare, "a long, b long")


def shingles(form: str) -> set[str]:
    return {form[i : i + SHINGLE] for i in range(max(1, len(form) - SHINGLE + 1))}


def _is_share(common: int, a: int, b: int) -> bool:
    """Whether sets of a and b shingles with so many in common are similar."""
    return common >= SIMILARITY * (a + b - common)


def _as_longs(text: bytes) -> np.ndarray:
    """The different shingles of a text with a byte for each character, in order. The
    eight bytes of a shingle are one long."""
    longs = np.sort(np.ndarray(len(text) - SHINGLE + 1, np.uint64, text, strides=1))
    return longs[np.append(True, longs[1:] != longs[:-1])]


class Line:
    """A line that is compared with others on the exact sets of shingles."""

    def __init__(self, form: str) -> None:
        self.form = form
        try:
            self.longs = _as_longs(form.encode("latin-1")) if len(form) >= SHINGLE else None
        except UnicodeEncodeError:
            self.longs = None

    def is_like(self, other: Line) -> bool:
        x, y = self.longs, other.longs
        if x is None or y is None:
            if min(len(self.form), len(other.form)) < SHINGLE:
                return self._is_like_plainly(other)
            # Few lines have more different characters than a byte can number.
            codes = np.frombuffer((self.form + other.form).encode("utf-32-le", "surrogatepass"), np.uint32)
            occurs = np.bincount(codes) > 0
            if np.count_nonzero(occurs) > 256:
                return self._is_like_plainly(other)
            numbers = (np.cumsum(occurs) - 1)[codes].astype(np.uint8).tobytes()
            x, y = _as_longs(numbers[: len(self.form)]), _as_longs(numbers[len(self.form) :])
        # The shorter set can't reach the share if it is too small for that.
        if min(len(x), len(y)) < SIMILARITY * max(len(x), len(y)):
            return False
        both = np.concatenate([x, y])
        both.sort(kind="stable")
        return _is_share(np.count_nonzero(both[1:] == both[:-1]), len(x), len(y))

    def _is_like_plainly(self, other: Line) -> bool:
        a, b = shingles(self.form), shingles(other.form)
        return _is_share(len(a & b), len(a), len(b))


@F.pandas_udf(T.BooleanType())
def _alike(left: pd.Series, right: pd.Series) -> pd.Series:
    """Whether the exact sets of shingles are similar enough."""
    # The pairs of one line often follow each other.
    held = lru_cache(maxsize=64)(Line)
    return pd.Series([held(a).is_like(held(b)) for a, b in zip(left, right, strict=True)], dtype=bool)


def _confirmed(pairs: DataFrame, forms: DataFrame) -> DataFrame:
    """The pairs (a, b) of line ids that are similar."""
    texts = pairs.join(forms.toDF("a", "left"), "a").join(forms.toDF("b", "right"), "b")
    return texts.where(_alike("left", "right")).select("a", "b")


def similar_lines(docs: DataFrame) -> DataFrame:
    """Every distinct line: id, the place where it stands first (doc_id, line) and
    root, the smallest id of the lines it is linked with."""
    spark = docs.sparkSession
    lines = _lines(docs)
    met = materialize_table(_met(lines.select("id", "form"), _banded), run_folder(spark, "line_bands"))
    # Only lines that met another are compared, so the texts of the others stay where they are.
    compared = F.when(_may_be_in(met)("id"), F.col("form")).alias("form")
    distinct = lines.select("id", "doc_id", "line", compared).repartition("id").groupBy("id")
    distinct = distinct.agg(F.min(F.struct("doc_id", "line")).alias("first"), F.first("form").alias("form"))
    distinct = materialize_table(distinct, run_folder(spark, "distinct_lines"))
    forms = distinct.where("form IS NOT NULL").select("id", "form")
    marked = materialize_table(_marked(forms), run_folder(spark, "line_bitmaps"))
    found = connected_components(_confirmed(_likely(_with_ends(met), marked), forms))
    found = connected_components(found.union(_links_apart(met, found, marked, forms)))
    rooted = distinct.join(found.withColumnRenamed("node", "id"), "id", "left")
    return rooted.select("id", "first.doc_id", "first.line", F.coalesce("root", "id").alias("root"))


def drop_similar_lines(docs: DataFrame) -> DataFrame:
    """`docs` without the lines that are like an earlier one, in a document with a
    smaller doc_id or before in the same.

    Adds kept_text, n_lines and n_removed in place of columns of those names.
    Blank lines stay. A null text counts as empty. A document with a null doc_id is
    kept whole and is no source for others; rows that repeat a doc_id are cut alike.
    """
    first = similar_lines(docs).groupBy("root").agg(F.min(F.struct("doc_id", "line")).alias("first"))
    kept = first.groupBy(F.col("first.doc_id").alias("_doc_id")).agg(F.collect_list("first.line").alias("_kept"))

    @F.pandas_udf("kept_text string, n_lines long, n_removed long")
    def cut(texts: pd.Series, whole: pd.Series, found: pd.Series) -> pd.DataFrame:
        rows = []
        for text, stays, numbers in zip(texts, whole, found, strict=True):
            lines, keep = text.split("\n"), set(() if numbers is None else numbers)
            left = lines if stays else [line for i, line in enumerate(lines) if i in keep or not line.strip(WHITE_SPACE)]
            rows.append(("\n".join(left), len(lines), len(lines) - len(left)))
        return pd.DataFrame(rows, columns=["kept_text", "n_lines", "n_removed"])

    joined = docs.join(kept, F.col("doc_id") == F.col("_doc_id"), "left")
    joined = joined.withColumn("_cut", cut(F.coalesce("text", F.lit("")), F.col("doc_id").isNull(), "_kept")).drop("_doc_id", "_kept")
    return joined.withColumns({name: F.col(f"_cut.{name}") for name in ("kept_text", "n_lines", "n_removed")}).drop("_cut")
