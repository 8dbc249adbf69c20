"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All but the last return only the columns of `documents`, so extra columns are dropped. Null IDs,
languages and sources pass through every stage, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, length, lit, size, when

from tripmill.llm.decontamination import find_contamination
from tripmill.llm.documents import exclude_documents
from tripmill.llm.line_dedup import remove_repeated_lines
from tripmill.llm.near_duplicates import drop_near_duplicates
from tripmill.llm.queries import pack_corpus, classify_documents, read_table
from tripmill.runtime import Scratch

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents the quality classifier rejects, including those with null text or no words.

    Duplicate rows are either all kept or all dropped.
    """
    classified_df = classify_documents(docs, read_table(spark, sf_dir, "labels"))
    return exclude_documents(docs.select(*COLUMNS), classified_df.filter("NOT kept"))


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate long runs of lines, keeping the first occurrence, and drop documents left blank.

    Unaffected documents pass through unchanged, including null or empty texts and duplicate rows.
    """
    deduped_df = remove_repeated_lines(docs.select(*COLUMNS))
    is_modified = size("removed_lines") > 0
    n_chars = when(is_modified, length("text")).otherwise(col("n_chars"))
    # Filter with explode: a predicate would be pushed below the line removal and recompute it.
    keep_marker = explode(
        when(~is_modified | col("text").rlike(r"\S"), array(lit(True)))
    )
    return (
        deduped_df.withColumn("stays", keep_marker)
        .withColumn("n_chars", n_chars)
        .select(*COLUMNS)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near duplicates, exact duplicates and repeated rows, keeping the lowest ID per cluster.

    Null and empty texts form a single cluster.
    """
    return drop_near_duplicates(docs.select(*COLUMNS))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words in benchmark passages. Keep empty ones."""
    contamination_df = find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return exclude_documents(
        docs.select(*COLUMNS), contamination_df.filter("contaminated")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the segments of 1,024-token sequences with their `ids`. Null text yields only EOS."""
    return pack_corpus(docs)


PIPELINE_STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", cut_repeated_lines),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply `PIPELINE_STAGES` to `documents`, materializing intermediate results as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = PIPELINE_STAGES
    with Scratch(spark) as scratch:
        for _, stage in filter_stages:
            docs = scratch.hold(stage(spark, docs, sf_dir))
        # Packing materializes its tokens eagerly, so its result outlives the scratch tables.
        return final_stage(spark, docs, sf_dir)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "tables", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument(
        "output", help="new folder for the pieces of the packed sequences"
    )
    args = parser.parse_args()
    spark = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    run(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
