"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.helpers import frame

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "one",
    "  Two   Words\r\n",
    "ÄRGER über 東京タワー 🙂 ▁mark \x00nul �   \U0010ffff",
    "a" * 700,
    "same row",
    "same row",
]


def documents(spark, texts, ids=None, n_partitions: int = 3) -> DataFrame:
    rows = zip(range(len(texts)) if ids is None else ids, texts)
    return frame(spark, "doc_id long, text string", rows).repartition(n_partitions)


def with_conflicting_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add string columns whose names collide with operators' output and temporary columns."""
    return docs.withColumns(
        {name: F.lit("mine") for name in ("row", "doc", "label", *names)}
    )


def generate_words(
    seed: int, count: int, alphabet: str = "bdfgklmnprstaeiou"
) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(count)]


def generate_text(seed: int, n_words: int, alphabet: str = "bdfgklmnprstaeiou") -> str:
    return " ".join(generate_words(seed, n_words, alphabet))


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
