"""Recurring refresh job: land a CSV delivery, load the warehouse tables and recompute the answers."""

from __future__ import annotations

import json
from functools import partial
from zlib import crc32

from pyspark.sql import DataFrame

from tripmill.frames import aggregate, union_all
from tripmill.functions.numbers import sum_money
from tripmill.months import Month
from tripmill.plans.cleaning import CleaningOptions, union_by_service
from tripmill.plans.landing import land_files
from tripmill.plans.loading import TripLoader
from tripmill.plans.tables import register_tables, read_stored_trips
from tripmill.reports.questions import compute_answers
from tripmill.runtime import run_concurrently
from tripmill.services import FILE_KEY, SERVICES
from tripmill.sources.feed import FeedFile, find_feed_files
from tripmill.sources.feed_folder import fingerprint_folder
from tripmill.sources.files import HadoopFileSystem, VersionedText
from tripmill.sources.lake import Lake
from tripmill.sources.partitions import partition_path
from tripmill.sources.warehouse import Table, Warehouse

ANSWERS_TABLE = "answers"


def refresh(
    feed_folder: str,
    lake: Lake,
    warehouse: Warehouse,
    options: CleaningOptions | None = None,
) -> dict[tuple[str, Month], str]:
    """Land and load the new or changed files in `feed_folder`, then store the four report answers.

    Returns each file's status ('new', 'replaced', 'unchanged' or 'unreadable'), keyed by service
    name and month. Data for other months is left unchanged. Fingerprints are checkpointed last,
    so a failed run can be completed by retrying it. The existing `zone` table is used as is.
    """
    spark = lake.spark
    loaders = [TripLoader(warehouse, service, options) for service in SERVICES]
    for loader in loaders:
        loader.options()
    lake.create(SERVICES)
    register_tables(warehouse)
    checkpoint = VersionedText(spark, f"{warehouse.location}/delivered_files")
    saved_states = json.loads(checkpoint.read() or "{}")
    fingerprints = fingerprint_folder(spark, feed_folder)
    fs = HadoopFileSystem(spark)

    def get_part_names(file: FeedFile) -> str:
        folder = f"{lake.folder(file.service)}/{partition_path(FILE_KEY, file.month)}"
        parts = fs.children(folder) if fs.exists(folder) else []
        return " ".join(part.name for part in parts)

    def get_state(file: FeedFile) -> str:
        """Fingerprint the file's content and its lake part names, which any other landing changes."""
        return f"{fingerprints.get(file.name)} {crc32(get_part_names(file).encode()):x}"

    def get_status(file: FeedFile) -> str:
        if file.name not in saved_states and not get_part_names(file):
            return "new"
        return (
            "unchanged"
            if get_state(file) == saved_states.get(file.name)
            else "replaced"
        )

    files = find_feed_files(spark, feed_folder, lambda service, month: True)
    statuses = {file.name: get_status(file) for file in files}
    attempted_files = land_files(
        [file for file in files if statuses[file.name] != "unchanged"], lake
    )
    statuses |= {
        file.name: "unreadable" for file in attempted_files if not file.readable
    }
    landed_files = [file for file in attempted_files if file.readable]
    load_jobs = [
        partial(loader.load, lake.read(loader.service), months)
        for loader in loaders
        if (
            months := [
                file.month for file in landed_files if file.service == loader.service
            ]
        )
    ]
    run_concurrently(spark, load_jobs)
    answers_df = compute_answers(warehouse)
    warehouse.overwrite(Table.like(ANSWERS_TABLE, answers_df), answers_df)
    if landed_files:
        checkpoint.write(
            json.dumps(
                saved_states | {file.name: get_state(file) for file in landed_files}
            )
        )
    return {(file.service.name, file.month): statuses[file.name] for file in files}


def summarize_stored_data(lake: Lake, warehouse: Warehouse) -> DataFrame:
    """Count quarantined lines, lake rows and trips, and sum trip amounts, per service and month."""
    rejected_dfs = {
        service: lake.read_quarantine(service).select(*FILE_KEY) for service in SERVICES
    }
    landed_dfs = {service: lake.read(service).select(*FILE_KEY) for service in SERVICES}
    stages = {
        "rejected_lines": union_by_service(rejected_dfs),
        "rows_landed": union_by_service(landed_dfs),
        "rows_loaded": read_stored_trips(warehouse).select(
            "service", *FILE_KEY, "total_amount"
        ),
    }
    return aggregate(
        union_all(
            df.selectExpr("*", f"'{name}' AS stage") for name, df in stages.items()
        ),
        ["service", *FILE_KEY],
        **{name: f"count_if(stage = '{name}')" for name in stages},
        total_amount=f"double({sum_money('total_amount')})",
    )
