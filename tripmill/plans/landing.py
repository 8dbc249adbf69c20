"""Land published CSV files in the lake and quarantine malformed lines."""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence
from dataclasses import replace
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp, expr

from tripmill.frames import aggregate, create_literal_df
from tripmill.functions.file_names import (
    feed_file_name,
    format_month,
    monthly_parquet_path,
)
from tripmill.functions.text import is_blank
from tripmill.plans.cleaning import union_by_service
from tripmill.runtime import Scratch, run_concurrently
from tripmill.services import ADDED_COLUMNS, FILE_KEY, SERVICES, Service
from tripmill.sources.feed import (
    FeedFile,
    find_feed_files,
    landed_rows,
    plain_name,
    read_feed,
)
from tripmill.sources.files import is_gzip_error
from tripmill.sources.lake import QUARANTINE_TYPES, Lake, replace_months
from tripmill.sources.monthly_parquet import find_monthly_files, read_monthly_files

logger = logging.getLogger(__name__)


def land_feed(
    feed_folder: str,
    lake: Lake,
    services: Collection[Service],
    years: Collection[int] | None = None,
) -> list[FeedFile]:
    """Land the files in `feed_folder` for the given services and years (all years by default)."""
    files = find_feed_files(
        lake.spark,
        feed_folder,
        lambda service, month: service in services
        and (years is None or month.year in years),
    )
    lake.create(services)
    return land_files(files, lake)


def land_files(files: Sequence[FeedFile], lake: Lake) -> list[FeedFile]:
    """Overwrite the lake and quarantine partitions for only the months in `files`.

    An invalid gzip file leaves its month unchanged and does not block the other files. It is
    recorded in the lake and returned with `readable` set to False.
    """
    jobs = [
        partial(_land_service, service_files, service, lake)
        for service in SERVICES
        if (
            service_files := [
                file for file in files if file.service == service and file.readable
            ]
        )
    ]
    landed_names = {
        file.name
        for service_files in run_concurrently(lake.spark, jobs)
        for file in service_files
    }
    if rejected_names := [file.name for file in files if file.name not in landed_names]:
        logger.warning("not landed, being no valid gzip: %s", ", ".join(rejected_names))
        names_df = create_literal_df(
            lake.spark, zip(rejected_names), {"file_name": "string"}
        )
        rejections_df = names_df.withColumn("refused_at", current_timestamp()).coalesce(
            1
        )
        rejections_df.write.parquet(lake.refusal_folder, mode="append")
    return [replace(file, readable=file.name in landed_names) for file in files]


def _land_service(
    files: Sequence[FeedFile], service: Service, lake: Lake
) -> Sequence[FeedFile]:
    """Decompress and parse each file once, split valid from invalid lines, and return landed files.

    Nothing is written to the lake until every file has been fully read.
    """
    with Scratch(lake.spark) as scratch:
        rejected_text = expr("IF(reason IS NULL, NULL, line_text)")
        try:
            parsed_df = scratch.hold(
                read_feed(lake.spark, files).withColumn("line_text", rejected_text)
            )
        except (PySparkException, Py4JJavaError) as error:
            remaining_files = [file for file in files if file.name not in str(error)]
            if len(remaining_files) == len(files) or not is_gzip_error(error):
                raise
            return remaining_files and _land_service(remaining_files, service, lake)

        months = [file.month for file in files]
        rejected_df = parsed_df.filter("reason IS NOT NULL").select(*QUARANTINE_TYPES)
        writes = [
            partial(
                lake.replace_months, service, landed_rows(parsed_df, service), months
            ),
            partial(
                replace_months, rejected_df, lake.quarantine_folder(service), months
            ),
        ]
        run_concurrently(lake.spark, writes)
    for file in files:
        if file.unbound_columns:
            logger.warning(
                "%s lacks or adds %s", file.name, ", ".join(file.unbound_columns)
            )
    logger.info("landed %s %s", service.name, ", ".join(map(str, months)))
    return files


def import_monthly_files(
    source: str, lake: Lake, services: Collection[Service]
) -> None:
    """Import the given services from a lake with one Parquet file per month, unifying schemas."""
    for service in services:
        files = find_monthly_files(lake.spark, source, service)
        df = read_monthly_files(lake.spark, files, service)
        lake.replace_months(service, df, [file.month for file in files])


def read_landed_rows(lake: Lake, with_added: bool = False) -> DataFrame:
    """Union the raw rows of all services, with common names for the pickup and drop-off times."""
    stored_dfs = {service: lake.read_with_added(service) for service in SERVICES}
    renamed_dfs = {
        service: df.toDF(*map(plain_name, df.columns))
        for service, df in stored_dfs.items()
    }
    common_columns = ["service", *FILE_KEY, "pickup_datetime", "dropoff_datetime"]
    common_columns += ["pulocationid", "dolocationid"]
    service_columns = [
        plain_name(name)
        for service in reversed(SERVICES)
        for name in service.feed_columns
    ]
    return union_by_service(renamed_dfs).select(
        *dict.fromkeys(common_columns + service_columns), *[ADDED_COLUMNS] * with_added
    )


def build_file_manifest(
    headers_df: DataFrame,
    lines_df: DataFrame,
    services: Collection[Service],
    years: Collection[int],
) -> DataFrame:
    """List the files a landing run expects, each 'present', 'empty' or 'missing' in the archive."""
    months = [
        (service.name, year, month)
        for service in services
        for year in years
        for month in range(1, 13)
    ]
    types = {"service": "string", "file_year": "int", "month": "int"}
    expected_df = create_literal_df(headers_df.sparkSession, months, types).selectExpr(
        "*", f"{feed_file_name('service', 'file_year', 'month')} AS file_name"
    )
    counts_df = aggregate(
        lines_df, ["file_name"], data_lines=f"count_if(NOT {is_blank('line_text')})"
    )
    return (
        expected_df.join(headers_df, "file_name", "left")
        .join(counts_df, "file_name", "left")
        .selectExpr(
            "service",
            "file_year",
            f"{format_month('month')} AS month_text",
            "file_name",
            f"{monthly_parquet_path('service', 'file_year', 'file_name')} AS lake_path",
            "coalesce(data_lines, 0) AS data_lines",
            """CASE
                WHEN header_line IS NULL THEN 'missing'
                WHEN data_lines > 0 THEN 'present'
                ELSE 'empty'
            END AS status""",
        )
    )
