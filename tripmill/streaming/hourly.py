"""Count pickups per zone and clock hour from a stream with out-of-order and duplicate rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tripmill.frames import aggregate, to_ddl
from tripmill.functions.times import truncate_to_hour, parse_timestamp
from tripmill.plans.cleaning import normalize_raw_rows, is_billable
from tripmill.runtime import Scratch, default_settings
from tripmill.services import Service
from tripmill.sources.files import HadoopFileSystem
from tripmill.sources.warehouse import Table, Warehouse
from tripmill.streaming.arrivals import start

# Duplicates can arrive at any time, so every row hash is retained in a disk-backed state store.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_KEY = ("hour_start", "pulocationid", "pickup_month")
_COUNT_TYPES = {
    "hour_start": "timestamp_ntz",
    "pulocationid": "bigint",
    "trips": "bigint",
    "last_batch": "bigint",
    "pickup_month": "int",
}


class HourlyPickups:
    """Counts a service's distinct billable rows in table `counts`, partitioned by pickup month.

    A micro-batch reads and rewrites only the partitions that have new rows. Each count records
    the last batch that updated it, which makes replays idempotent. Updated partitions are first
    written in full to a staging directory, so a replay can recover from an interrupted overwrite.
    """

    def __init__(self, warehouse: Warehouse, service: Service) -> None:
        self.warehouse = warehouse
        self.service = service
        self.counts = Table(
            f"{service.name}_hourly_pickups", _COUNT_TYPES, ["pickup_month"]
        )
        self._revision_folder = f"{warehouse.location}/{self.counts.name}_revision"

    def follow(
        self,
        raw_df: DataFrame,
        checkpoint: str,
        trigger_interval: str | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start counting pickups from `raw_df`. The table must stay paired with its checkpoint.

        `state_partitions` cannot be changed after the first run. It defaults to the session's
        number of shuffle partitions.
        """
        self.warehouse.declare(self.counts)
        writer = (
            self._first_seen(raw_df)
            .writeStream.outputMode("update")
            .foreachBatch(self._add)
        )
        shuffle_config = (
            {"spark.sql.shuffle.partitions": str(state_partitions)}
            if state_partitions
            else {}
        )
        with default_settings(
            raw_df.sparkSession, _ROCKSDB_STATE_CONFIG, shuffle_config
        ):
            return start(writer, checkpoint, trigger_interval)

    def read(self) -> DataFrame:
        return self.warehouse.read(self.counts.name).select(
            "hour_start", "pulocationid", "trips"
        )

    def _first_seen(self, raw_df: DataFrame) -> DataFrame:
        """Deduplicate the stream, emitting each row's hour and zone when it first appears.

        `dropDuplicates` would send all duplicates of a row to one task, whereas an aggregation
        combines them before the shuffle. The batch timestamp, which is stable across replays,
        distinguishes new rows from those already seen.
        """
        # Add zero so that -0.0 and 0.0 serialize identically.
        fields_sql = ", ".join(
            (
                f"{field.feed_name} + 0D"
                if field.feed_type == "double"
                else field.feed_name
            )
            for field in self.service.fields
        )
        billable_df = normalize_raw_rows(raw_df, self.service).filter(
            is_billable(self.service)
        )
        hashed_df = billable_df.selectExpr(
            f"unhex(sha2(to_json(struct({fields_sql})), 256)) AS digest",
            f"{truncate_to_hour(parse_timestamp(self.service.feed_name('pickup_time')))} AS hour_start",
            "pulocationid",
            "current_timestamp() AS batch_time",
        )
        deduplicated_df = aggregate(
            hashed_df.filter("hour_start IS NOT NULL"),
            ["digest", "hour_start", "pulocationid"],
            is_new="min(batch_time) = max(batch_time)",
        )
        return deduplicated_df.filter("is_new").selectExpr(
            "hour_start",
            "pulocationid",
            "year(hour_start) * 100 + month(hour_start) AS pickup_month",
        )

    def _add(self, pickups_df: DataFrame, batch_id: int) -> None:
        spark = self.warehouse.spark
        with Scratch(spark) as scratch:
            new_counts_df = scratch.hold(aggregate(pickups_df, _KEY, trips="count(*)"))
            months = [
                month
                for (month,) in new_counts_df.select("pickup_month")
                .distinct()
                .collect()
            ]
            if months and not self._has_revision(batch_id):
                updated_df = self._revised(new_counts_df, months, batch_id).hint(
                    "rebalance", "pickup_month"
                )
                updated_df.write.parquet(self._revision_folder, mode="overwrite")
        if months:
            self.warehouse.overwrite(self.counts, self._revision())

    def _revised(
        self, new_counts_df: DataFrame, months: list[int], batch_id: int
    ) -> DataFrame:
        existing_df = self.warehouse.read(self.counts.name)
        combined_df = existing_df.filter(
            existing_df.pickup_month.isin(months)
        ).unionByName(new_counts_df, True)
        existing_trips_sql = "sum(IF(last_batch IS NULL, 0, trips))"
        trips_sql = (
            f"IF(max(last_batch) >= {batch_id}, {existing_trips_sql}, sum(trips))"
        )
        return aggregate(combined_df, _KEY, trips=trips_sql, last_batch=f"{batch_id}L")

    def _revision(self) -> DataFrame:
        return self.warehouse.spark.read.schema(to_ddl(_COUNT_TYPES)).parquet(
            self._revision_folder
        )

    def _has_revision(self, batch_id: int) -> bool:
        is_committed = HadoopFileSystem(self.warehouse.spark).exists(
            f"{self._revision_folder}/_SUCCESS"
        )
        return (
            is_committed
            and not self._revision().filter(f"last_batch = {batch_id}").isEmpty()
        )
