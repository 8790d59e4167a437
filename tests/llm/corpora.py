"""Small corpora for tests. All texts are synthetic."""

import os
import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import make_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"

# Column names that collide with the operators' internal columns.
CLASHING_NAMES = (
    *(
        "block",
        "count",
        "content_hash",
        "key",
        "doc",
        "copies",
        "size",
        "score",
        "label",
        "kept",
    ),
    *(
        "id",
        "part",
        "message",
        "day",
        "pattern",
        "verdict",
        "n_tokens",
        "draw",
        "odd.name",
    ),
)


def sample_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    syllables = "ka lo mi ren tu sa vé pol ni dar".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 5))) for _ in range(n_words)
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("extra").alias(name) for name in CLASHING_NAMES))


def make_documents_df(spark: SparkSession, rows) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, source]) rows, adding columns operators must ignore."""
    return with_clashing_columns(
        make_df(spark, DOCUMENTS_SCHEMA, [(*row, None)[:3] for row in rows])
    )


EDGE_CASE_DOCUMENTS = [
    (-5, None, "web"),
    (1, "", None),
    (2, " \t\r\n\x0b\x0c", "web"),
    (3, "non breaking 　 wide\x00 \x1c 🙂 ﻿", "books"),
    (4, random_text(4, 60_000), "books"),
    (5, " " + "x" * 30_001, ""),
    (6, random_text(6, 40), "web"),
    (6, random_text(6, 40), "web"),
    (7, random_text(70, 40), "web"),
    (7, random_text(71, 40), None),
    (None, random_text(8, 40), "web"),
    (None, random_text(6, 40), "web"),
    (None, None, None),
]
