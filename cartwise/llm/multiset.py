"""Document fingerprints that add up: a homomorphic multiset hash.

Every paragraph is hashed to a wide vector of +1 and -1, and a text's
fingerprint is the sum of its paragraphs' vectors modulo a power of two. The
order of paragraphs does not matter, and a paragraph can be added to or taken
from a fingerprint without the rest of the text. As the vectors of different
paragraphs are nearly orthogonal, the distance of two fingerprints also tells
how many paragraphs the texts do not share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise.functions.ranking import with_global_index
from cartwise.sources.sinks import materialize_table, run_folder

HASHES = 2
LANES = 64 * HASHES
# More than any text has paragraphs, so no number of copies adds up to nothing.
MODULUS = 1 << 32
# Two counters side by side in one long: bits 0-30 and 32-62 hold up to 2^31 - 1 each,
# more than a text can have paragraphs.
PAIR = (1 << 32) | 1
LOW = (1 << 32) - 1


def _centred(value: Column) -> Column:
    """The value modulo MODULUS, from -MODULUS / 2 up."""
    half = MODULUS // 2
    return (F.pmod(value + half, F.lit(MODULUS)) - half).cast("int")


def fingerprints(texts: DataFrame, keys: list[str]) -> DataFrame:
    """Columns `keys` and lanes (array<int>) for every group of `texts` rows
    with the same keys; a null text counts as empty, which is one empty
    paragraph."""
    paragraphs = texts.select(*keys, F.explode(F.split(F.coalesce("text", F.lit("")), "\n")).alias("paragraph"))
    hashes = [F.xxhash64(F.lit(seed), "paragraph").alias(f"h{seed}") for seed in range(HASHES)]
    pairs = [
        F.sum(F.shiftrightunsigned(f"h{seed}", bit).bitwiseAND(F.lit(PAIR))).alias(f"s{seed}_{bit}") for seed in range(HASHES) for bit in range(32)
    ]
    sums = paragraphs.select(*keys, *hashes).groupBy(*keys).agg(F.count("*").alias("n"), *pairs)
    ones = [half for s in sums.columns[len(keys) + 1 :] for half in (F.col(s).bitwiseAND(F.lit(LOW)), F.shiftrightunsigned(s, 32))]
    return sums.select(*keys, F.array(*(_centred(2 * one - F.col("n")) for one in ones)).alias("lanes"))


def added(lanes: Column, more: Column) -> Column:
    """The fingerprint of both texts' paragraphs together."""
    return F.zip_with(lanes, more, lambda a, b: _centred(a.cast("long") + b))


def removed(lanes: Column, less: Column) -> Column:
    """The fingerprint without the paragraphs behind `less`."""
    return F.zip_with(lanes, less, lambda a, b: _centred(a.cast("long") - b))


def likeness(lanes: Column, other: Column) -> Column:
    """About the share of paragraphs that two texts have in common, 0 to 1;
    exactly 1 for equal fingerprints. Its standard error is about 0.09."""

    def squares(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda total, v: total + v.cast("double") * v)

    apart, both = squares(removed(lanes, other)), squares(lanes) + squares(other)
    return F.when(both == 0, 1.0).otherwise(F.greatest(F.lit(0.0), 1 - apart / both))


def digits(lanes: Column) -> Column:
    """The lanes as text, eight hexadecimal digits each."""
    return F.array_join(F.transform(lanes, lambda v: F.lower(F.lpad(F.hex(F.pmod(v, F.lit(MODULUS))), 8, "0"))), "")


def with_next(docs: DataFrame) -> DataFrame:
    """Columns doc_id, n_chars and next_id: the next larger doc_id, after the
    largest the smallest."""
    sizes = docs.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.max(F.length(F.coalesce("text", F.lit("")))).alias("n_chars"))
    placed = with_global_index(sizes, [F.col("doc_id")], "place")
    total = placed.count()
    after = placed.select(F.col("doc_id").alias("next_id"), F.pmod(F.col("place") - 1, F.lit(max(total, 1))).alias("place"))
    return placed.join(after, "place").select("doc_id", F.col("n_chars").cast("long"), "next_id")


def spliced(docs: DataFrame, order: DataFrame) -> DataFrame:
    """Columns doc_id, text and edited: the text with its last floor(n / 2)
    code points replaced by as many from the start of the next document."""
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    wanted = order.select(F.col("doc_id").alias("for_id"), half.alias("half"), F.col("next_id").alias("doc_id"))
    heads = texts.join(wanted, "doc_id").select(F.col("for_id").alias("doc_id"), F.expr("substring(text, 1, half)").alias("head"))
    heads = heads.groupBy("doc_id").agg(F.max("head").alias("head"))
    kept = F.expr("substring(text, 1, length(text) - length(text) div 2)")
    return texts.join(heads, "doc_id").select("doc_id", "text", F.concat(kept, "head").alias("edited"))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every document, its edited text (see `spliced`) and compare.

    Columns doc_id, n_chars, edited_sha256, lanes, edited_lanes, near_edited and
    near_next (likeness to the edited text and to the next document). Rows with
    a null doc_id are left out; rows that repeat a doc_id count as one document
    whose paragraphs are those of all its rows.
    """
    order = with_next(docs)
    texts = spliced(docs, order)
    pairs = texts.select("doc_id", F.inline(F.array(F.struct(F.lit(False).alias("is_edited"), "text"), F.struct(F.lit(True).alias("is_edited"), F.col("edited").alias("text")))))
    lanes = fingerprints(pairs, ["doc_id", "is_edited"])
    own, edited = (F.max(F.when(F.col("is_edited") == side, F.col("lanes"))) for side in (False, True))
    digests = texts.groupBy("doc_id").agg(F.max(F.sha2("edited", 256)).alias("edited_sha256"))
    found = lanes.groupBy("doc_id").agg(own.alias("lanes"), edited.alias("edited_lanes")).join(digests, "doc_id")
    found = materialize_table(found, run_folder(docs.sparkSession, "multiset"))
    after = found.select(F.col("doc_id").alias("next_id"), F.col("lanes").alias("next_lanes"))
    return found.join(order, "doc_id").join(after, "next_id").select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        "lanes",
        "edited_lanes",
        likeness(F.col("lanes"), F.col("edited_lanes")).alias("near_edited"),
        likeness(F.col("lanes"), F.col("next_lanes")).alias("near_next"),
    )
