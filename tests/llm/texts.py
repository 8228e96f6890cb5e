"""Synthetic text data for tests."""

import random

from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two WORDS",
    "ÉCOLE école école İ ß 😀 日本語 é",
    "nul\0byte \x1c separators \x85 here",
    "  padded  with   spaces \r\n and lines\n",
    "a" * 3_000,
    "again " * 700,
]

_SYLLABLES = "ka lo mi ren tus an el or vi sha tem pu dré ñon".split()


def generate_prose(rng: random.Random, num_words: int) -> str:
    """Generate sentences containing ``num_words`` random synthetic words in total."""
    sentences = []
    while num_words > 0:
        length = min(num_words, rng.randint(4, 14))
        words = (
            "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(length)
        )
        sentences.append(" ".join(words).capitalize() + ".")
        num_words -= length
    return " ".join(sentences)


def documents(spark: SparkSession, rows) -> DataFrame:
    """Create a DataFrame of ``(doc_id, text)`` rows with at most three partitions."""
    return spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(3)
