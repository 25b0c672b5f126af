"""SentencePiece ids for whole texts, and texts from ids.

A merge model starts from single characters and joins, again and again, the
best scored neighbours that form a piece. The same result can be found from the
left without replaying all merges: take the longest piece that starts here,
accept it if it and the piece before come out again when their joined text is
merged alone, else try a shorter one, and step back where none fits. A sequence
in which all neighbours agree is the one that the merges produce. Positions
known to lead nowhere are marked in a bit field, so none is tried twice.

No piece of a usual model goes on over a word's end, so every word is encoded
on its own and frequent words only once per task.
"""

from __future__ import annotations

import math
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from sentencepiece import sentencepiece_model_pb2 as proto

SPACE = "▁"
# Words and pairs of pieces that a Python worker remembers, some 300 bytes each.
REMEMBERED = 1 << 18
ROWS_AT_ONCE = 256
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6


class PieceModel:
    """The vocabulary of a merge-type model that leaves characters as they are
    and spells unknown ones in bytes; other models raise a ValueError."""

    def __init__(self, model: bytes):
        spec = proto.ModelProto.FromString(model)
        normalizer = spec.normalizer_spec
        if spec.trainer_spec.model_type != proto.TrainerSpec.BPE or not spec.trainer_spec.byte_fallback:
            raise ValueError("only merge-type models with byte fallback are supported")
        if normalizer.precompiled_charsmap or normalizer.remove_extra_whitespaces or spec.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError("only models that leave characters and white space as they are are supported")
        if unsupported := {p.type for p in spec.pieces} - {NORMAL, UNKNOWN, CONTROL, BYTE}:
            raise ValueError(f"piece types {unsupported} are not supported")
        self.prefix = SPACE if normalizer.add_dummy_prefix else ""
        self.end_id = next(i for i, p in enumerate(spec.pieces) if p.piece == spec.trainer_spec.eos_piece)
        self.score = {p.piece: p.score for p in spec.pieces if p.type == NORMAL}
        self.ids = {p.piece: (i,) for i, p in enumerate(spec.pieces) if p.type == NORMAL}
        self.byte_ids = {int(p.piece[1:-1], 16): i for i, p in enumerate(spec.pieces) if p.type == BYTE}
        self.texts = [self._text(p.piece, p.type, spec.trainer_spec.unk_surface) for p in spec.pieces]
        self.spaced = {i for i, p in enumerate(spec.pieces) if p.type == NORMAL and p.piece.startswith(SPACE)}
        self.byte_of = np.full(len(self.texts), -1)
        self.byte_of[list(self.byte_ids.values())] = list(self.byte_ids)
        self.is_byte = self.byte_of >= 0
        self.automaton = ahocorasick.Automaton()
        for piece in self.score:
            self.automaton.add_word(piece, (len(piece) - 1, piece))
        self.automaton.make_automaton()
        self.shorter = {piece: next((piece[:n] for n in range(len(piece) - 1, 0, -1) if piece[:n] in self.score), None) for piece in self.score}
        self.words = re.compile(self._word_pattern(), re.DOTALL)
        self.history = lru_cache(None)(self._history)
        self.agree = lru_cache(REMEMBERED)(self._agree)
        self.encode_word = lru_cache(REMEMBERED)(self._encode_word)

    @staticmethod
    def _text(piece: str, kind: int, unknown: str) -> bytes:
        return {NORMAL: piece.replace(SPACE, " "), UNKNOWN: unknown}.get(kind, "").encode()

    def _word_pattern(self) -> str:
        """Characters that stand side by side in some piece form groups. No
        merge joins two groups, so a text can be cut wherever the group changes."""
        if any(SPACE in piece.lstrip(SPACE) for piece in self.score):
            return ".+"
        group: dict[str, frozenset[str]] = {}
        for signs in {frozenset(signs) for piece in self.score if len(signs := piece.lstrip(SPACE)) > 1}:
            met = {group.get(c, frozenset()) for c in signs}
            if len(met) > 1 or not signs <= next(iter(met)):
                joined = signs.union(*met)
                group.update(dict.fromkeys(joined, joined))
        runs = ["[" + re.escape("".join(sorted(g))) + "]+" for g in sorted(set(group.values()), key=len, reverse=True)]
        return f"{SPACE}*(?:{'|'.join([*runs, f'[^{SPACE}]'])})|{SPACE}+"

    def _history(self, piece: str) -> list[tuple[float, str, str]] | None:
        """What merging this text does step by step: the score of the next merge
        and the first and last part until then. None if the piece doesn't result."""
        parts, steps = list(piece), []
        while True:
            pairs = [(-self.score[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)) if a + b in self.score]
            if not pairs:
                break
            score, i = min(pairs)
            steps.append((-score, parts[0], parts[-1]))
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return [*steps, (-math.inf, piece, piece)] if parts == [piece] else None

    def _agree(self, before: str, piece: str) -> bool:
        """Whether both come out again when their joined text is merged: their own
        merges are replayed side by side, the best first and of equal ones the
        left, and none over the border may come before them."""
        left, right = self.history(before), self.history(piece)
        if left is None or right is None:
            return False
        i = j = 0
        while True:
            (a, _, last), (b, first, _) = left[i], right[j]
            over = self.score.get(last + first)
            if over is not None and over > a and over >= b:
                return False
            if a >= b:
                if a == -math.inf:
                    return True
                i += 1
            else:
                j += 1

    def split(self, text: str) -> list[str]:
        """The pieces of a text; characters without a piece stand alone."""
        longest = list(text)
        for end, (before, piece) in self.automaton.iter(text):
            longest[end - before] = piece
        size, agree, failed = len(text), self.agree, bytearray(len(text) // 8 + 1)
        found: list[str] = []
        at, piece = 0, longest[0] if text else None
        while at < size:
            end = at + len(piece)
            if not failed[end >> 3] >> (end & 7) & 1 and (agree(found[-1], piece) if found else self.history(piece)):
                found.append(piece)
                at, piece = end, longest[end] if end < size else None
                continue
            piece = self.shorter.get(piece)
            if piece is None:
                failed[at >> 3] |= 1 << (at & 7)
                piece = found.pop()
                at -= len(piece)
        return found

    def _encode_word(self, word: str) -> bytes:
        ids = [i for piece in self.split(word) for i in self.ids.get(piece) or (self.byte_ids[b] for b in piece.encode())]
        return array("i", ids).tobytes()

    def encode(self, text: str | None) -> bytes:
        """The ids of a text as 32-bit integers, without an end id."""
        if not text:
            return b""
        words = self.words.findall(self.prefix + text.replace(" ", SPACE))
        return b"".join(map(self.encode_word, words))

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids. Bytes that form no character become U+FFFD each."""
        numbers, spelled = ids.tolist(), self.is_byte[ids]
        parts = [self.texts[i] for i in numbers]
        if spelled.any():
            edges = np.flatnonzero(np.diff(spelled, prepend=False, append=False))
            for start, end in zip(edges[::2], edges[1::2], strict=True):
                run = bytes(self.byte_of[ids[start:end]].tolist())
                parts[start] = _readable(run)
        text = b"".join(parts).decode()
        first = next((i for i in numbers if self.texts[i] or self.is_byte[i]), None)
        return text[1:] if self.prefix and first in self.spaced else text


def _readable(run: bytes) -> bytes:
    try:
        run.decode()
        return run
    except UnicodeDecodeError as bad:
        return run[: bad.start] + "�".encode() + _readable(run[bad.start + 1 :])


@lru_cache(2)
def _loaded(model: bytes) -> PieceModel:
    return PieceModel(model)


def read_model(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def _add_ids(batches: Iterator[pa.RecordBatch], pieces: PieceModel) -> Iterator[pa.RecordBatch]:
    end = np.int32(pieces.end_id).tobytes()
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            part = batch.slice(at, ROWS_AT_ONCE)
            found = [pieces.encode(text.as_py()) + end for text in part["text"]]
            offsets = np.cumsum([0, *map(len, found)]) // 4
            ids = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(found), np.int32)))
            yield pa.RecordBatch.from_arrays([*part.columns, ids], [*part.schema.names, "ids"])


def _add_decoded(batches: Iterator[pa.RecordBatch], pieces: PieceModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            part = batch.slice(at, ROWS_AT_ONCE)
            texts = [None if own.values is None else pieces.decode(own.values.to_numpy()) for own in part["ids"]]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*part.schema.names, "decoded"])


IDS = T.StructField("ids", T.ArrayType(T.IntegerType())), _add_ids
DECODED = T.StructField("decoded", T.StringType()), _add_decoded


def _with_columns(docs: DataFrame, model: bytes, *columns: tuple) -> DataFrame:
    """`docs` with columns that the same Python worker adds one after the other."""
    fields, steps = zip(*columns, strict=True)
    rows = docs.drop(*(field.name for field in fields))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for step in steps:
            batches = step(batches, _loaded(shared.value))
        return batches

    return rows.mapInArrow(run, T.StructType([*rows.schema, *fields]))


def encode(docs: DataFrame, model: bytes) -> DataFrame:
    """`docs` with the column ids (array<int>): the pieces of the whole text and
    an end id. A null or empty text has the end id only; a column named ids is
    replaced, all others stay."""
    return _with_columns(docs, model, IDS)


def decode(encoded: DataFrame, model: bytes) -> DataFrame:
    """`encoded` with the column decoded: the text that the column ids spells.
    Null ids have a null text; a column named decoded is replaced."""
    return _with_columns(encoded, model, DECODED)


def round_trip(docs: DataFrame, model: bytes) -> DataFrame:
    """`docs` with the columns of `encode` and `decode`, in one pass."""
    return _with_columns(docs, model, IDS, DECODED)
