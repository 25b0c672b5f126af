"""Small made-up document tables for the tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
GAPS = [" ", "  ", "\n", "\t", " \x0b", "\r\n", "\x0c"]


def documents(spark: SparkSession, texts: dict[int, str | None]) -> DataFrame:
    rows = [(i, t, None, "made up", None if t is None else len(t)) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def prose(seed: int, n_words: int, vocabulary: int = 400) -> list[str]:
    """Random words, some of them accented, upper-case or with signs."""
    rng = random.Random(seed)
    return [rng.choice(["w", "É", "Ab", "x-", "漢", "n b"]) + str(rng.randrange(vocabulary)) for _ in range(n_words)]


def joined(words: list[str], seed: int = 0) -> str:
    """The words with mixed white space between them."""
    rng = random.Random(seed)
    return "".join(w + rng.choice(GAPS) for w in words)


def odd_texts() -> dict[int, str | None]:
    """Null, empty, blank, one-word, repeated and very long texts."""
    long = joined(prose(7, 30_000, 50_000), 1)
    return {900: None, 901: "", 902: " \n\t ", 903: "one", 904: "one", 905: "a " * 500, 906: long, 907: long, 908: "\x00   \U0001f600"}
