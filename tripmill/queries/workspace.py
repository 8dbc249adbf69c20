"""An isolated, initially empty lake and warehouse for a single run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmill.runtime import scratch_path, unique_name
from tripmill.sources.lake import Lake
from tripmill.sources.warehouse import Table, Warehouse


class Workspace:
    """Per-run storage in the shared directory. Not cleaned up, because results are read lazily."""

    def __init__(self, spark: SparkSession) -> None:
        self.root = scratch_path(spark)
        self.lake = Lake(spark, self.path("lake"))
        self.warehouse = Warehouse(spark, unique_name(), self.path("warehouse"))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def store(self, table_name: str, df: DataFrame) -> DataFrame:
        """Write `df` to a warehouse table and return a DataFrame backed by that table."""
        self.warehouse.overwrite(Table.like(table_name, df), df)
        return self.warehouse.read(table_name)
