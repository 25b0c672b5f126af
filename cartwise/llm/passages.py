"""Cut passages that repeat within or across documents.

The words of all documents form a De Bruijn graph: every window of `window`
consecutive words is an edge between its first and its last words. An edge
that occurs more than once is a repeat, and where repeated edges follow each
other both in a document and at their source, they form one nonbranching path,
that is, one long repeated span.

Edges are dealt out by their anchor, the smallest hash among the short word
runs inside them. Equal edges have equal anchors, and neighbouring edges mostly
share one, so a whole run of edges travels as one small record. Every task
settles the repeats among its own words first, so a passage that a third of all
documents share arrives once per task and not once per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwise.llm.memory import give_back, tidy
from cartwise.llm.words import GAP, word_blocks

WINDOW_WORDS = 20
ANCHOR_WORDS = 8
TEXT_BYTES_AT_ONCE = 1 << 18
WORDS_AT_ONCE = 1 << 17
# Text whose edges meet in one group, which bounds the memory of a task.
GROUP_BYTES = 3 << 20
BASE = 0x9E3779B97F4A7C15
PATH = "doc_id long, start long, edges long, source_id long, source_start long"

_powers: dict[str, np.ndarray] = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(kind: str, n: int) -> np.ndarray:
    """BASE (or its inverse modulo 2^64) to the powers 0 to n - 1."""
    if len(_powers[kind]) < n:
        base = BASE if kind == "up" else pow(BASE, -1, 1 << 64)
        _powers[kind] = np.cumprod(np.append(np.uint64(1), np.full(n - 1, base, np.uint64)))
    return _powers[kind][:n]


def _slice_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of values[start:end] for every start and end, from
    prefix sums of a polynomial."""
    sums = np.append(np.uint64(0), np.cumsum(values * _power("up", len(values))))
    h = (sums[ends] - sums[starts]) * _power("down", len(values) + 1)[starts]
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple[int, bool, bytes]]]:
    """Documents as lists of (doc_id, continues the one before, text), about
    TEXT_BYTES_AT_ONCE each; longer texts are cut between words."""
    held, size = [], 0
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
            text, at = text.as_py() or b"", 0
            while at < len(text):
                gap = GAP.search(text, at + TEXT_BYTES_AT_ONCE) if len(text) - at > TEXT_BYTES_AT_ONCE else None
                end = gap.start() if gap else len(text)
                held.append((doc_id, at > 0, text[at:end]))
                size, at = size + end - at, end
                if size >= TEXT_BYTES_AT_ONCE:
                    yield held
                    held, size = [], 0
    if held:
        yield held


def _hashed_words(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """All words in order as arrays with the rows hash, doc_id and word number."""
    number = np.zeros(0, np.int64)
    for pieces in _pieces(batches):
        data = np.frombuffer(b" ".join(text for _, _, text in pieces), np.uint8)
        begins = np.cumsum([0, *(len(text) + 1 for _, _, text in pieces[:-1])])
        is_word = (data != 32) & (data - np.uint8(9) > 4)
        edges = np.flatnonzero(np.diff(is_word, prepend=False, append=False))
        starts, ends = edges[::2], edges[1::2]
        piece = np.searchsorted(begins, starts, "right") - 1
        done = number[-1] + 1 if pieces[0][1] and len(number) else 0
        number = np.arange(len(starts)) - np.searchsorted(starts, begins)[piece] + np.where(piece == 0, done, 0)
        doc = np.array([d for d, _, _ in pieces], np.int64)[piece]
        hashes = _slice_hashes(data.astype(np.uint64) + np.uint64(1), starts, ends)
        if len(starts):
            yield np.stack([hashes.view(np.int64), doc, number])


def _least(values: np.ndarray, n: int) -> np.ndarray:
    """The minimum of every n consecutive values."""
    span = 1
    while 2 * span <= n:
        values, span = np.minimum(values[:-span], values[span:]), 2 * span
    return np.minimum(values[: len(values) - (n - span)], values[n - span :]) if n > span else values


def _paths(doc: np.ndarray, start: np.ndarray, source: np.ndarray, source_start: np.ndarray) -> np.ndarray:
    """Join repeated edges, ordered by document and start, into paths along
    which document and source advance together. Rows as in PATH."""
    if not len(doc):
        return np.zeros((5, 0), np.int64)
    follows = (np.diff(doc) == 0) & (np.diff(start) == 1) & (np.diff(source) == 0) & (np.diff(source_start) == 1)
    first = np.append(0, np.flatnonzero(~follows) + 1)
    edges = np.diff(np.append(first, len(doc)))
    return np.stack([doc[first], start[first], edges, source[first], source_start[first]])


def _earlier(keys: np.ndarray, doc: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For keys in document order: each position's first equal key, and
    whether that one lies at another place."""
    order = np.argsort(keys, kind="stable")
    new = np.append(True, keys[order][1:] != keys[order][:-1])[: len(keys)]
    source = np.empty(len(keys), np.int64)
    source[order] = order[np.maximum.accumulate(np.where(new, np.arange(len(keys)), 0))]
    return source, (doc != doc[source]) | (start != start[source])


def _edge_records(words: np.ndarray, window: int, anchor: int, groups: int) -> Iterator[pa.RecordBatch]:
    """Settle the repeats among these words; records of all first edges."""
    if (np.diff(words[1]) < 0).any():
        words = words[:, np.argsort(words[1], kind="stable")]
    hashes, doc, number = words[0].view(np.uint64), words[1], words[2]
    if len(hashes) < window:
        return
    at = np.arange(len(hashes) - window + 1)
    whole = (doc[at] == doc[at + window - 1]) & (number[at + window - 1] - number[at] == window - 1)
    runs = np.arange(len(hashes) - anchor + 1)
    anchors = _least(_slice_hashes(hashes, runs, runs + anchor), window - anchor + 1)[whole]
    edges = _slice_hashes(hashes, at, at + window)[whole]
    doc, number = doc[at][whole], number[at][whole]
    source, repeated = _earlier(edges, doc, number)
    found = _paths(doc[repeated], number[repeated], doc[source[repeated]], number[source[repeated]])

    first = source == np.arange(len(edges))
    anchors, edges, doc, number = anchors[first], edges[first], doc[first], number[first]
    if not len(edges):
        return
    new = np.append(True, (np.diff(doc) != 0) | (np.diff(number) != 1) | (np.diff(anchors) != 0))
    begin = np.flatnonzero(new)
    length = np.diff(np.append(begin, len(edges)))
    group = ((anchors[begin] * np.uint64(BASE)) >> np.uint64(32)) % np.uint64(groups)
    order = np.argsort(group.astype(np.uint32), kind="stable")
    begin, length, group = begin[order], length[order], group[order].astype(np.int64)
    moved = np.repeat(begin - np.append(0, np.cumsum(length)[:-1]), length) + np.arange(len(edges))
    edges = edges[moved]
    cuts = np.append(np.flatnonzero(np.diff(group, prepend=-1)), len(group))
    inner = np.append(0, np.cumsum(length))[cuts]

    def packed(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
        return pa.array([values[a:b].tobytes() for a, b in zip(bounds, bounds[1:], strict=False)], pa.binary())

    yield pa.RecordBatch.from_arrays(
        [
            pa.array(group[cuts[:-1]]),
            packed(anchors[begin], cuts),
            packed(doc[begin], cuts),
            packed(number[begin].astype(np.uint32), cuts),
            packed(length.astype(np.uint32), cuts),
            packed(edges, inner),
            pa.array([found.tobytes(), *[None] * (len(cuts) - 2)], pa.binary()),
        ],
        ["bucket", "anchor", "doc", "number", "length", "edge", "found"],
    )


def _meet(table: pa.Table) -> pa.Table:
    """Repeated paths among the edges of one group, and those found before."""

    def column(name: str, kind: type) -> np.ndarray:
        return np.frombuffer(b"".join(table[name].to_pylist()), kind)

    doc, number, length = column("doc", np.int64), column("number", np.uint32).astype(np.int64), column("length", np.uint32)
    ends = np.cumsum(length, dtype=np.int64)
    order = np.lexsort((number, doc))
    length = length[order].astype(np.int64)
    step = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
    moved = np.repeat(ends[order] - length, length) + step
    doc, number = np.repeat(doc[order], length), np.repeat(number[order], length) + step
    anchor = np.repeat(column("anchor", np.uint64)[order], length)
    edge = column("edge", np.uint64)[moved]
    source, repeated = _earlier((anchor ^ edge * np.uint64(BASE)) * np.uint64(BASE | 2), doc, number)
    # The words at the source must agree in both hashes, not only in their mix.
    repeated &= (anchor == anchor[source]) & (edge == edge[source])
    paths = [_paths(doc[repeated], number[repeated], doc[source[repeated]], number[source[repeated]])]
    del doc, number, anchor, edge, source, repeated, moved, step, order
    give_back()
    paths += [np.frombuffer(found, np.int64).reshape(5, -1) for found in table["found"].to_pylist() if found]
    return pa.table(list(np.concatenate(paths, axis=1)), names=[field.split()[0] for field in PATH.split(", ")])


def repeated_spans(docs: DataFrame, window: int = WINDOW_WORDS, anchor: int = ANCHOR_WORDS) -> DataFrame:
    """Spans whose every window of `window` words also starts earlier: in a
    document with a smaller doc_id, or before in the same one.

    Columns doc_id, start and n_words (in words), source_id and source_start,
    where the same words stand. Spans of one document may overlap. Documents
    with a null doc_id or text have none.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text")).where("doc_id IS NOT NULL")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = max(1 + size // GROUP_BYTES, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    @tidy
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for words in _hashed_words(batches):
            held.append(words)
            n += words.shape[1]
            if n >= WORDS_AT_ONCE:
                joined = np.concatenate(held, axis=1)
                yield from _edge_records(joined, window, anchor, groups)
                held, n = [joined[:, 1 - window :]], window - 1
        if held:
            yield from _edge_records(np.concatenate(held, axis=1), window, anchor, groups)

    schema = "bucket long, anchor binary, doc binary, number binary, length binary, edge binary, found binary"
    paths = rows.mapInArrow(emit, schema).groupBy("bucket").applyInArrow(_meet, PATH)
    return _compact(paths, window)


def _compact(paths: DataFrame, window: int) -> DataFrame:
    """Join paths that continue each other, at the document and the source."""
    by_doc = Window.partitionBy("doc_id").orderBy("start")
    shift = F.col("source_start") - F.col("start")
    continues = (
        (F.lag(F.col("start") + F.col("edges")).over(by_doc) == F.col("start"))
        & (F.lag("source_id").over(by_doc) == F.col("source_id"))
        & (F.lag(shift).over(by_doc) == shift)
    )
    numbered = paths.withColumn("new", F.when(continues, 0).otherwise(1))
    numbered = numbered.withColumn("path", F.sum("new").over(by_doc.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("doc_id", "path").agg(
        F.min("start").alias("start"),
        (F.sum("edges") + window - 1).alias("n_words"),
        F.min("source_id").alias("source_id"),
        F.min("source_start").alias("source_start"),
    ).drop("path")


def _cut(text: bytes | None, spans: np.ndarray | None) -> tuple[bytes, int, int]:
    """The words outside `spans`, joined by one space, and how many words
    there were and went."""
    merged: list[list[int]] = []
    for start, n in sorted((s["start"], s["n_words"]) for s in (spans if spans is not None else ())):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], start + n)
        else:
            merged.append([start, start + n])
    kept, total, removed = [], 0, 0
    for words in word_blocks(text or b""):
        at = total
        for start, end in merged:
            if end > total and start < total + len(words):
                kept += words[at - total : max(start, total) - total]
                at = min(end, total + len(words))
                removed += at - max(start, total)
        kept += words[at - total :]
        total += len(words)
    return b" ".join(kept), total, removed


def drop_repeated_spans(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """`docs` without the words of its repeated spans.

    Adds kept_text (the words that stay, joined by one space), n_words and
    n_removed, in place of columns of those names. The first occurrence of a
    passage stays. A null text counts as empty; a document with a null doc_id
    is kept whole and is no source for others; rows that repeat a doc_id are
    cut alike.
    """
    spans = repeated_spans(docs, window).groupBy("doc_id").agg(F.collect_list(F.struct("start", "n_words")).alias("_spans"))

    @F.pandas_udf("kept_text string, n_words long, n_removed long")
    def cut(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
        cuts = (_cut(text, spans) for text, spans in zip(texts, found, strict=True))
        return pd.DataFrame([(text.decode(), n, gone) for text, n, gone in cuts], columns=["kept_text", "n_words", "n_removed"])

    spans = spans.withColumnRenamed("doc_id", "_doc_id")
    joined = docs.join(spans, F.col("doc_id") == F.col("_doc_id"), "left").drop("_doc_id")
    # Else a filter on the new columns would cut every text a second time, in a worker of its own.
    once = cut.asNondeterministic()
    joined = joined.withColumn("_cut", once(F.col("text").cast("binary"), "_spans"))
    for name in ("kept_text", "n_words", "n_removed"):
        joined = joined.withColumn(name, F.col(f"_cut.{name}"))
    return joined.drop("_cut", "_spans")
