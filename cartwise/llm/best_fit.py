"""Pack tokenised documents into sequences without cutting those that fit.

Only a document longer than a sequence is cut, into full sequences and what is left
over. The pieces are then placed from the longest to the shortest, each into the open
sequence that it fills best. A segment tree over the room left in sequences finds
that one in logarithmic time.

Every task packs what it reads, a bounded number of tokens at a time. A sequence is
only left with room where nothing else of the same batch fits in.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

SEQUENCE_TOKENS = 2048
# Tokens that a task holds and packs at once, four bytes each.
BATCH_TOKENS = 1 << 23
PIECE = "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long"
# How byte-level vocabularies split a text before they merge bytes.
BYTE_LEVEL_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class Piece(NamedTuple):
    doc_id: int | None
    number: int
    start: int
    ids: np.ndarray


class OpenSequences:
    """Sequences with room left, found by their room."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        # How many sequences are open below each node; leaf r stands for room r.
        self.counts = [0] * (2 * self.leaves)
        self.by_room: list[list[list[Piece]]] = [[] for _ in range(capacity + 1)]

    def add(self, room: int, sequence: list[Piece]) -> None:
        self.by_room[room].append(sequence)
        self._count(room, 1)

    def take(self, room: int) -> list[Piece]:
        self._count(room, -1)
        return self.by_room[room].pop()

    def _count(self, room: int, change: int) -> None:
        node = self.leaves + room
        while node:
            self.counts[node] += change
            node >>= 1

    def tightest(self, size: int) -> int | None:
        """The least room of at least `size` that an open sequence has."""
        node = self.leaves + size
        while not self.counts[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node *= 2
            node += not self.counts[node]
        return node - self.leaves


def best_fit(pieces: Iterable[Piece], capacity: int = SEQUENCE_TOKENS) -> list[list[Piece]]:
    """The pieces in sequences of at most `capacity` ids, longest pieces first."""
    found, still_open = [], OpenSequences(capacity)
    for piece in sorted(pieces, key=lambda p: len(p.ids), reverse=True):
        size = len(piece.ids)
        room = still_open.tightest(size)
        if room is None:
            room, sequence = capacity, []
            found.append(sequence)
        else:
            sequence = still_open.take(room)
        sequence.append(piece)
        if room > size:
            still_open.add(room - size, sequence)
    return found


def pieces_of(doc_id: int | None, ids: np.ndarray, capacity: int = SEQUENCE_TOKENS) -> Iterator[Piece]:
    """The document whole, or cut into pieces of `capacity` ids after a first one
    that takes what is over."""
    ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
    for number, end in enumerate(ends):
        start = max(end - capacity, 0)
        yield Piece(doc_id, number, start, ids[start:end])


def _byte_signs() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: itself if
    it can be seen in Latin-1, else the next one from U+0100 on."""
    seen = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    unseen = [b for b in range(256) if b not in seen]
    return {chr(b): b for b in seen} | {chr(256 + n): b for n, b in enumerate(unseen)}


@lru_cache(1)
def encoder(definition: str) -> Callable[[str], np.ndarray]:
    """Encodes texts as the tokenizer of this JSON definition does. A plain
    byte-level vocabulary whose ids follow the order of its merges is handed to the
    faster of two libraries; the result is the same."""
    parts = json.loads(definition)
    model, split, added = parts["model"], parts["pre_tokenizer"] or {}, parts["added_tokens"]
    is_plain = model["type"] == "BPE" and split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split["add_prefix_space"]
    is_plain = is_plain and not parts["normalizer"] and not any(model.get(k) for k in ("dropout", "ignore_merges", "end_of_word_suffix", "continuing_subword_prefix"))
    is_plain = is_plain and not any(token[k] for token in added for k in ("single_word", "lstrip", "rstrip", "normalized"))
    if is_plain:
        merged = ["".join(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        ranks = [model["vocab"][token] for token in merged]
        is_plain = ranks == sorted(ranks)
    if not is_plain:
        tokenizer = Tokenizer.from_str(definition)
        return lambda text: np.array(tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
    signs, special = _byte_signs(), {token["content"]: token["id"] for token in added}
    tokens = {bytes(signs[c] for c in token): number for token, number in model["vocab"].items() if token not in special}
    encoding = tiktoken.Encoding("byte level", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=tokens, special_tokens=special)
    return lambda text: encoding.encode_to_numpy(text, allowed_special="all")


def _batches(pieces: Iterable[Piece]) -> Iterator[list[Piece]]:
    held, size = [], 0
    for piece in pieces:
        held.append(piece)
        size += len(piece.ids)
        if size >= BATCH_TOKENS:
            yield held
            held, size = [], 0
    if held:
        yield held


def pack_whole(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per document, or per piece of one that is longer than a sequence.

    `tokenizer` is the JSON definition of a tokenizer; every document is its text's
    ids, whole, and `end_id`. A null text counts as empty. Columns doc_id, piece (from
    0), start (the document's ids before the piece), length, ids (little-endian
    32-bit integers), sequence_id and offset in the sequence. Each row of `docs` is
    packed, also where a doc_id repeats or is null; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()), ("sequence_id", pa.int64()), ("offset", pa.int64())])

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        encode = encoder(shared.value)
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids = np.append(encode(text.as_py() or ""), np.uint32(end_id)).astype("<u4", copy=False)
                yield from pieces_of(doc_id, ids, capacity)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence_id, rows = TaskContext.get().partitionId() << 33, []
        for held in _batches(pieces(batches)):
            for sequence in best_fit(held, capacity):
                offset = 0
                for p in sequence:
                    rows.append((p.doc_id, p.number, p.start, len(p.ids), p.ids.tobytes(), sequence_id, offset))
                    offset += len(p.ids)
                sequence_id += 1
                if len(rows) >= 1000:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)
                    rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, PIECE)
