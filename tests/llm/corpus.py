"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, spark_partition_id

from tripmill.frames import create_literal_df

DOCUMENT_TYPES = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "doc_rank",
    "text_hash",
    "kept",
    "lines",
    "node",
    "salt",
    "label",
    "ids",
    "host",
    "path",
    "score",
    "n_words",
    "spans",
    "digest",
    "quality",
    "start",
    "count",
    "queue",
    "stays",
)

# Disable auto-broadcast and partition coalescing so small tables are shuffled like large ones.
FORCE_SHUFFLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_SYLLABLES = "ba ke li mo nu ra se ti vo zu ña ür ché don mar pel".split()
_STOP_WORDS = "the of a in to and is it".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate one line of synthetic sentences. Texts from different seeds share no long passage."""
    rng = random.Random(seed)
    words = []
    for _ in range(n_words):
        synthetic_word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        word = rng.choice(_STOP_WORDS) if rng.random() < 0.3 else synthetic_word
        words.append(word + ("." if rng.random() < 0.08 else ""))
    return " ".join(words)


def split_words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame from tuples of ID, text, and optionally language and source."""
    full_rows = [
        (*row, *("en", "web")[len(row) - 2 :], len(row[1] or "")) for row in rows
    ]
    return create_literal_df(spark, full_rows, DOCUMENT_TYPES).repartition(
        num_partitions
    )


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Return rows with nulls, empty and very long texts, a duplicate and an ID with two texts."""
    duplicate_row = (first_id + 6, generate_text(9006, 80), "en", "web")
    return [
        (first_id, None, None, None),
        (first_id + 1, "", "en", None),
        (first_id + 2, " \t\n\r\n ", None, "web"),
        (first_id + 3, "Ünï\x00çode 😀\u00a0\u2028İK <|endoftext|> ?!", "en", "web"),
        (first_id + 4, generate_text(9004, 100_000), "en", "web"),
        (first_id + 5, "x" * 150_000, "en", "web"),
        duplicate_row,
        duplicate_row,
        (first_id + 7, generate_text(9007, 70), "en", "web"),
        (first_id + 7, generate_text(9008, 70), "en", "web"),
        (None, generate_text(9009, 70), "en", "web"),
        (None, generate_text(9010, 70), "en", "web"),
    ]


def count_rows_per_partition(df: DataFrame) -> Counter[int]:
    """Return the row counts of `df`, keyed by partition ID."""
    return Counter(
        partition_id for (partition_id,) in df.select(spark_partition_id()).collect()
    )


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("Python|Arrow|Pandas", plan))
