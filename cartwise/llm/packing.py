"""Pack tokenised documents into training sequences with next to no padding.

Documents arrive one by one and are placed at once. Every full window of a long
document is a sequence of its own; what is left over goes to the open window, or
a new one, after which the sum of squares over the fill levels (how many open
windows are filled that far) is least. That keeps windows of all levels at hand,
so most documents find one that they fill to the brim.

Every task packs what it reads, in memory bounded by the open windows it may
have. Beyond that, and at its end, open windows are poured together and cut at
the border. The very last tokens of a task become sequences whose lengths are
powers of two, which need no padding.
"""

from __future__ import annotations

import re
from array import array
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cartwise.llm.memory import tidy

SEQUENCE_TOKENS = 4096
OPEN_WINDOWS = 1024
# Words that a Python worker remembers, some 200 bytes each.
REMEMBERED = 1 << 19
PIECE = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    ids: np.ndarray
    doc_tokens: int

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[:at]), self._replace(start=self.start + at, ids=self.ids[at:])


class Packer:
    """Places pieces into windows of `capacity` tokens, one after the other."""

    def __init__(self, capacity: int = SEQUENCE_TOKENS, open_windows: int = OPEN_WINDOWS):
        self.capacity, self.most_open = capacity, open_windows
        self.levels = np.zeros(capacity + 1, np.int64)
        self.windows: dict[int, list[list[Piece]]] = defaultdict(list)

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        """The windows that are full once this piece is placed."""
        while len(piece.ids) >= self.capacity:
            full, piece = piece.cut(self.capacity)
            yield [full]
        if not len(piece.ids):
            return
        level = self._best_level(len(piece.ids))
        window = []
        if level:
            window = self.windows[level].pop()
            self.levels[level] -= 1
        window.append(piece)
        if level + len(piece.ids) == self.capacity:
            yield window
            return
        self._open(level + len(piece.ids), window)
        if self.levels.sum() > self.most_open:
            *full, rest = self._poured()
            yield from full
            self._open(sum(len(p.ids) for p in rest), rest)

    def _open(self, level: int, window: list[Piece]) -> None:
        if level:
            self.windows[level].append(window)
            self.levels[level] += 1

    def _best_level(self, size: int) -> int:
        """The fill level, 0 for a new window, at which placing `size` tokens
        leaves the least sum of squares; the fullest among equals."""
        before, after = self.levels[: self.capacity - size + 1], self.levels[size:]
        change = 2 * (after - before) + 2
        change[0] -= 1
        change[-1] -= 1
        change[1:][before[1:] == 0] = np.iinfo(np.int64).max
        return len(change) - 1 - int(np.argmin(change[::-1]))

    def _poured(self) -> list[list[Piece]]:
        """All open windows poured into full ones and a last one that isn't."""
        poured, room = [[]], self.capacity
        for level in sorted(self.windows, reverse=True):
            for piece in (p for window in self.windows[level] for p in window):
                while len(piece.ids) >= room:
                    full, piece = piece.cut(room)
                    poured[-1].append(full)
                    poured.append([])
                    room = self.capacity
                if len(piece.ids):
                    poured[-1].append(piece)
                    room -= len(piece.ids)
        self.windows.clear()
        self.levels[:] = 0
        return poured

    def finish(self) -> Iterator[list[Piece]]:
        """What is still open, the last tokens in powers of two."""
        *full, rest = self._poured()
        yield from full
        left = sum(len(p.ids) for p in rest)
        while left:
            room = 1 << left.bit_length() - 1
            left -= room
            window = []
            while room:
                piece, after = rest[0].cut(room)
                window.append(piece)
                room -= len(piece.ids)
                rest[:1] = [after] if len(after.ids) else []
            yield window


class KnownWords(dict):
    """The ids of words, found when first asked for. Starts anew when full."""

    def __init__(self, encode: Callable[[bytes], bytes]):
        self.encode = encode

    def __missing__(self, word: bytes) -> bytes:
        ids = self.encode(word)
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = ids
        return ids


class WordTokenizer:
    """Ids of whole texts. If the tokenizer drops white space, words are looked
    up, and of new ones the plain ones are handed to its model alone."""

    LAST_SIGNS = "!#$%&*,.:;?"

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        a, b, both, spaced = map(self._encode, [b"a", b"b", b"a b", b" a\n\tb "])
        self.by_word = a + b == both == spaced
        tail = 2 * self.LAST_SIGNS.encode()
        self.by_sign = self._encode(b"a" + tail) == a + self._encode(tail)
        self.forms = self._letter_forms() if self.by_word else {}
        self.plain = re.compile(f"[{''.join(map(chr, self.forms))}]+" if self.forms else "(?!)")
        self.tokenize = self.tokenizer.model.tokenize
        self.known = KnownWords(self._encode_word)

    def _letter_forms(self) -> dict[int, str]:
        """Latin letters that never part a word, with what the model is given for
        each. None of them combines with a letter beside it."""
        normalizer, splitter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        if splitter is None or any(token.content.isalpha() for token in self.tokenizer.get_added_tokens_decoder().values()):
            return {}
        forms = {}
        for code in filter(lambda code: chr(code).isalpha(), range(0x250)):
            word = f"a{chr(code)}a"
            parts = splitter.pre_tokenize_str(normalizer.normalize_str(word) if normalizer else word)
            if len(parts) == 1 and len(parts[0][0]) > 2 and parts[0][0][0] == parts[0][0][-1] == "a":
                forms[code] = parts[0][0][1:-1]
        return forms

    def _encode(self, text: bytes) -> bytes:
        return array("I", self.tokenizer.encode(text.decode(), add_special_tokens=False).ids).tobytes()

    def _encode_word(self, word: bytes) -> bytes:
        text = word.decode()
        if self.plain.fullmatch(text):
            return array("I", [token.id for token in self.tokenize(text.translate(self.forms))]).tobytes()
        core = text.rstrip(self.LAST_SIGNS)
        if self.by_sign and core != text and self.plain.fullmatch(core):
            return self.known[core.encode()] + self.known[text[len(core) :].encode()]
        return self._encode(word)

    def encode(self, text: bytes) -> bytes:
        """The ids of a text as little-endian 32-bit integers."""
        return b"".join(map(self.known.__getitem__, text.split())) if self.by_word else self._encode(text)


@lru_cache(2)
def _loaded(definition: str) -> WordTokenizer:
    return WordTokenizer(definition)


def _rows(windows: Iterable[list[Piece]], first_id: int) -> Iterator[dict]:
    for number, window in enumerate(windows):
        offset = 0
        for p in window:
            yield dict(doc_id=p.doc_id, start=p.start, length=len(p.ids), ids=p.ids.tobytes(), doc_tokens=p.doc_tokens, sequence_id=first_id + number, offset=offset)
            offset += len(p.ids)


def pack(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece of a document in a sequence.

    `tokenizer` is the JSON definition of a tokenizer; every document is its
    text's ids, whole, and `end_id`. A null text counts as empty. Columns doc_id,
    start (the document's ids before the piece), length, ids (little-endian
    32-bit integers), doc_tokens, sequence_id and offset in the sequence. Each
    row of `docs` is packed, also where a doc_id repeats or is null; other
    columns are ignored. Sequences hold `capacity` tokens or a power of two.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    end = np.array([end_id], "<u4").tobytes()

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[list[Piece]]:
        packer, words = Packer(capacity), _loaded(shared.value)
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                own = np.frombuffer(words.encode(text.as_py() or b"") + end, "<u4")
                yield from packer.add(Piece(doc_id, 0, own, len(own)))
        yield from packer.finish()
        words.known.clear()

    @tidy
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []
        for row in _rows(windows(batches), TaskContext.get().partitionId() << 33):
            held.append(row)
            if len(held) == 1000:
                yield pa.RecordBatch.from_pylist(held, schema)
                held = []
        if held:
            yield pa.RecordBatch.from_pylist(held, schema)

    schema = pa.schema([(name, pa.binary() if name == "ids" else pa.int64()) for name in (column.split()[0] for column in PIECE.split(", "))])
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(run, PIECE)
