"""Run the corpus operators with their production parameters on a folder of Parquet tables.

    documents   doc_id, text, lang, source, n_chars
    labels      doc_id, quality, toxic (each 0 or 1), for a subset of the documents
    benchmark   item_id, text
    pages       page_id, url, html

Queries report digests in place of texts and token ids, so that runs are cheap to compare.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from tripmill.frames import create_literal_df
from tripmill.llm.decontamination import find_contamination
from tripmill.llm.line_dedup import remove_repeated_lines
from tripmill.llm.near_duplicates import group_near_duplicates
from tripmill.llm.packing import pack_by_mixture
from tripmill.llm.quality_classifier import classify_quality, train_classifier
from tripmill.llm.quality_rules import apply_quality_rules
from tripmill.llm.secret_scan import BASE_KINDS, KINDS, most_common_words, scan_secrets
from tripmill.llm.suffix_dedup import remove_repeated_bytes
from tripmill.llm.toxicity import score_toxicity, train_toxicity
from tripmill.llm.url_filter import filter_urls

TOKENIZER_NAME = "byte_bpe_50k.json"

# Host, path and verdict.
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def classify_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Classify documents that have no URL, using `source` as the host and `lang` as the path."""
    return classify_quality(
        docs, train_classifier(docs, labels), col("source"), col("lang")
    )


def pack_corpus(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into windows of 1,024 tokens. `tokenizer_dir` defaults to `$TOKENIZER_DIR`."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    return pack_by_mixture(docs, tokenizer_file).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
        "ids",
    )


def site_aware_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality from its text and site, and flag whether it is kept."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return classify_documents(docs, labels).select(
        "doc_id", "kept", "quality", "text_quality", "host_prior", "path_prior"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the 20% holdout's labels."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    return score_toxicity(
        docs, train_toxicity(docs, labels.filter(~is_held_out))
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        _count(col("hits")).alias("n_hits"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in sequences packed to the corpus's source mixture."""
    return pack_corpus(read_table(spark, data_dir, "documents")).drop("ids")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, and report the matching items."""
    docs, benchmark_df = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_contamination(docs, benchmark_df).select(
        "doc_id",
        "n_words",
        "n_hit",
        _count(col("item_ids")).alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts and whether it passes the quality rule filter."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    scored_df = apply_quality_rules(read_table(spark, data_dir, "documents"))
    return scored_df.select("doc_id", *count_cols, "base_failed", "kept", "quality")


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics from removing all duplicated 200-byte substrings."""
    return remove_repeated_bytes(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        _count(col("spans")).alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as `kind:start:end`, with counts and a digest for `BASE_KINDS`.

    The span of a base kind is the full regex match, so an `assign` span includes the key.
    """
    docs = read_table(spark, data_dir, "documents")

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding.kind.isin(*kinds))

    def to_full_match(finding: Column) -> Column:
        return struct(
            (finding.start - finding.key_length).alias("start"),
            array_position(lit(list(KINDS)), finding.kind).alias("rank"),
            finding.end.alias("end"),
            finding.kind.alias("kind"),
        )

    def format_spans(findings: Column) -> Column:
        matches = sort_array(transform(findings, to_full_match))
        spans = transform(matches, lambda m: concat_ws(":", m.kind, m.start, m.end))
        return array_join(spans, ",")

    return scan_secrets(docs, most_common_words(docs)).select(
        "doc_id",
        *(_count(filter_findings(kind)).alias(f"n_{kind}") for kind in BASE_KINDS),
        sha2(format_spans(filter_findings(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page is allowed or blocked, and which of `URL_RULES` matched."""
    rules_df = create_literal_df(
        spark, URL_RULES, dict.fromkeys(("host", "path", "verdict"), "string")
    )
    return filter_urls(read_table(spark, data_dir, "pages"), rules_df).drop("url")


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate runs of 3 lines or 200 bytes across all texts, keeping the first occurrence."""
    return remove_repeated_lines(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_lines",
        _count(col("removed_lines")).alias("n_removed_lines"),
        "text",
    )


def near_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at 0.8 similarity of 5-word shingles, marking the one kept per cluster."""
    return group_near_duplicates(read_table(spark, data_dir, "documents")).drop(
        "text_hash"
    )


def _count(array_col: Column) -> Column:
    return size(array_col).cast("long")
