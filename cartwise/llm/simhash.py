"""Near-duplicate documents by SimHash, linked with ball hashing.

Each text gets a 64-bit fingerprint: the bitwise majority over the hashes of
its word shingles. To link all fingerprints within `max_distance` bits of each
other, every distinct fingerprint emits the fingerprints within half that
distance, and two fingerprints that can meet do so at a shared variant.

For an odd distance 2m+1 the halves are m and m+1. Two fingerprints at exactly
that distance differ in the parity of their set bits, so only those with odd
parity go out to m+1 flips. Of 2m+1 flips, m+1 always lie in the same half of
the word, so only those combinations are needed. Both facts cut the variants
for distance 3 from 2,081 to 561 on average without losing a link.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.llm.components import connected_components, spanning_links
from cartwise.llm.memory import tidy
from cartwise.llm.words import word_blocks
from cartwise.sources.sinks import materialize_table, run_folder

SEED = 42
BITS = 64
# Variants that meet in one group, and so the memory of a task: about 10 bytes each, twice while sorting.
GROUP_VARIANTS = 1 << 20
FINGERPRINTS_AT_ONCE = 2048


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """SimHash of one text; 0 for a null text or one without words."""
    ones, total, tail = np.zeros(BITS, np.int64), 0, []
    for words in word_blocks((text or b"").lower()):
        words = tail + words
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
        ones += _bit_counts(hashes)
        total += len(hashes)
        tail = words[max(0, len(words) - shingle_words + 1) :]
    if not total and tail:
        ones, total = _bit_counts(np.array([xxhash.xxh64_intdigest(b" ".join(tail), SEED)], np.uint64)), 1
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.int64)[0])


def _bit_counts(hashes: np.ndarray) -> np.ndarray:
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return bits.sum(axis=0, dtype=np.int64)


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Columns (doc_id, fingerprint long) for every row of `docs`."""

    @tidy
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text.as_py(), shingle_words) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.int64())], ["doc_id", "fingerprint"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(run, "doc_id long, fingerprint long")


def flips(max_distance: int) -> tuple[np.ndarray, int, int]:
    """Bit masks to apply, fewest flips first, and how many of them
    fingerprints of even and of odd parity use."""
    near, half = max_distance // 2, BITS // 2
    chosen = [c for n in range(near + 1) for c in combinations(range(BITS), n)]
    even = len(chosen)
    if max_distance % 2:
        chosen += [tuple(i + side for i in c) for side in (0, half) for c in combinations(range(half), near + 1)]
    return np.array([sum(1 << i for i in c) for c in chosen], np.uint64), even, len(chosen)


def near_links(distinct: DataFrame, max_distance: int) -> DataFrame:
    """Links (a, b) that connect all fingerprints in the one-column table
    `distinct` that differ in at most `max_distance` bits."""
    masks, even, odd = flips(max_distance)
    groups = 1 + distinct.count() * (even + odd) // 2 // GROUP_VARIANTS
    groups = max(groups, int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    @tidy
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for at in range(0, len(values), FINGERPRINTS_AT_ONCE):
                part = values[at : at + FINGERPRINTS_AT_ONCE]
                is_odd = np.bitwise_count(part) % 2 == 1
                sides = [(part[~is_odd], even), (part[is_odd], odd)]
                variants = np.concatenate([(p[:, None] ^ masks[:n]).ravel() for p, n in sides])
                used = np.concatenate([np.tile(np.arange(n, dtype=np.uint32), len(p)) for p, n in sides])
                group = (variants * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)) % np.uint64(groups)
                order = np.argsort(group.astype(np.uint32), kind="stable")
                group, variants, used = group[order], variants[order], used[order]
                cuts = np.append(np.flatnonzero(np.diff(group, prepend=groups)), len(group))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(group[cuts[:-1]].astype(np.int64)),
                        pa.array([variants[a:b].tobytes() for a, b in zip(cuts, cuts[1:], strict=False)], pa.binary()),
                        pa.array([used[a:b].tobytes() for a, b in zip(cuts, cuts[1:], strict=False)], pa.binary()),
                    ],
                    ["bucket", "variants", "used"],
                )

    def meet(table: pa.Table) -> pa.Table:
        variants = np.frombuffer(b"".join(table["variants"].to_pylist()), np.uint64)
        used = np.frombuffer(b"".join(table["used"].to_pylist()), np.uint32)
        order = np.argsort(variants)
        same = variants[order][1:] == variants[order][:-1]
        shared = order[np.append(same, False) | np.append(False, same)]
        shared = shared[np.lexsort((used[shared], variants[shared]))]
        variants, used = variants[shared], used[shared]
        first = np.flatnonzero(np.diff(variants, prepend=~variants[:1]))
        centre = np.repeat(first, np.diff(np.append(first, len(variants))))
        original = variants ^ masks[used]
        # Members that all needed the longer half are linked where they meet with fewer flips.
        a, b = original[used[centre] < even], original[centre][used[centre] < even]
        close = (np.bitwise_count(a ^ b) <= max_distance) & (a != b)
        a, b = spanning_links(a[close].view(np.int64), b[close].view(np.int64))
        return pa.table({"a": a, "b": b})

    balls = distinct.mapInArrow(emit, "bucket long, variants binary, used binary")
    return balls.groupBy("bucket").applyInArrow(meet, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """One row (doc_id, fingerprint long, component_id) per document.

    A-Z are lower-cased first. Shingles repeat as often as they occur; a text
    with fewer words than `shingle_words` is one shingle, a null or wordless
    text has fingerprint 0, which links like any other. `component_id` is the
    smallest doc_id reachable over links of at most `max_distance` bits. Rows
    that repeat a doc_id each get a row; a null doc_id stays null and joins
    its component without naming it. Other columns of `docs` are ignored.
    """
    spark = docs.sparkSession
    marked = materialize_table(fingerprints(docs, shingle_words), run_folder(spark, "simhash"))
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    found = connected_components(near_links(distinct.select("fingerprint"), max_distance))
    rooted = distinct.join(found.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    rooted = rooted.withColumn("root", F.coalesce("root", "fingerprint"))
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = rooted.join(named, "root").select("fingerprint", "component_id")
    return marked.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")
