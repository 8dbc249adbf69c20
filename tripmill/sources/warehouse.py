"""Typed Parquet tables in one database of Spark's catalog."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tripmill.frames import validate_schema, to_ddl
from tripmill.functions.text import literal
from tripmill.runtime import Scratch, unsorted_writes
from tripmill.sources.files import HadoopFileSystem
from tripmill.sources.partitions import partition_path, write_and_find_stale_partitions

_CODEC_SETTING = "spark.sql.parquet.compression.codec"


@dataclass(frozen=True)
class Table:
    """A table's name, column types and partition columns."""

    name: str
    types: Mapping[str, str]
    partition_by: Sequence[str] = ()

    @classmethod
    def like(cls, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> Table:
        return cls(name, dict(df.dtypes), partition_by)

    @property
    def data_columns(self) -> list[str]:
        return [name for name in self.types if name not in self.partition_by]


class Warehouse:
    """A database whose tables are stored at `{location}/{table}`.

    Every write validates the schema first and matches columns by name. The files are the source of
    truth: a session with an empty catalog registers them when it declares the table.
    Tables are compressed with Zstandard, unless the session that declares them sets a codec.
    """

    def __init__(
        self, spark: SparkSession, database: str, location: str | None = None
    ) -> None:
        if not (database.isascii() and database.isidentifier()):
            raise ValueError(f"{database!r} is not a valid database name")
        self.spark = spark
        self.database = database
        self._files = HadoopFileSystem(spark)
        default_location = f"{spark.conf.get('spark.sql.warehouse.dir')}/{database}.db"
        self.location = self._files.absolute(location or default_location)
        self._declared: dict[str, Table] = {}

    def exists(self) -> bool:
        """Return whether the database exists in the catalog or as files from an earlier session."""
        return self.spark.catalog.databaseExists(self.database) or self._files.exists(
            self.location
        )

    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def read(self, name: str) -> DataFrame:
        """Refresh a table's cached metadata and read its current contents."""
        self.spark.catalog.refreshTable(self.qualified(name))
        return self.spark.table(self.qualified(name))

    def open(self, table: Table) -> DataFrame:
        """Like `read`, but declare the table first, so one never written to reads as empty."""
        self.declare(table)
        return self.read(table.name)

    def declare(self, table: Table) -> None:
        """Create the table if it does not exist. Raise if it exists with a different schema."""
        if self._declared.get(table.name) == table:
            return
        if self.spark.catalog.tableExists(self.qualified(table.name)):
            validate_schema(
                self.read(table.name), table.types, f"stored table {table.name}"
            )
        else:
            self._create(table)
        self._declared[table.name] = table

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows without rewriting existing data."""
        self._insert(table, self._checked(table, df), overwrite=False)

    def overwrite(self, table: Table, df: DataFrame) -> None:
        """Overwrite the partitions present in `df`, or the whole table if it is unpartitioned."""
        df = self._checked(table, df)
        if table.partition_by or not self.read(table.name).inputFiles():
            self._insert(table, df, overwrite=True)
            return
        # Stage first: Spark truncates an unpartitioned table before computing `df`, which may fail.
        with Scratch(self.spark) as scratch:
            self._insert(table, scratch.hold(df), overwrite=True)

    def replace_partitions(
        self, table: Table, df: DataFrame, partitions: Iterable[tuple]
    ) -> None:
        """Replace the contents of `partitions` with `df`, truncating any that receive no rows."""
        self.declare(table)
        name = self.qualified(table.name)
        existing = {
            row.partition for row in self.spark.sql(f"SHOW PARTITIONS {name}").collect()
        }
        targets = [
            key
            for key in partitions
            if partition_path(table.partition_by, key) in existing
        ]
        stale_partitions = write_and_find_stale_partitions(
            df,
            table.partition_by,
            targets,
            lambda batch_df: self.overwrite(table, batch_df),
        )
        for key in stale_partitions:
            values = zip(table.partition_by, key, strict=True)
            spec = ", ".join(
                f"{column} = {literal(str(value))}" for column, value in values
            )
            nulls = ", ".join("NULL" for _ in table.data_columns)
            self.spark.sql(
                f"INSERT OVERWRITE {name} PARTITION ({spec}) SELECT {nulls} WHERE false"
            )

    def _insert(self, table: Table, df: DataFrame, overwrite: bool) -> None:
        with unsorted_writes(df.sparkSession):
            df.write.insertInto(self.qualified(table.name), overwrite=overwrite)

    def _checked(self, table: Table, df: DataFrame) -> DataFrame:
        """Validate `df` and match the stored table's column order, as inserts are positional."""
        validate_schema(df, table.types, f"rows for table {table.name}")
        self.declare(table)
        columns = self.spark.table(self.qualified(table.name)).columns
        return df if df.columns == columns else df.select(*columns)

    def _create(self, table: Table) -> None:
        name = self.qualified(table.name)
        folder = f"{self.location}/{table.name}"
        self._files.make_folder(folder)
        partition_clause = f"PARTITIONED BY ({', '.join(table.partition_by)})"
        codec_option = (
            "" if self.spark.conf.get(_CODEC_SETTING, None) else ", compression 'zstd'"
        )
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION {literal(self.location)}"
        )
        self.spark.sql(f"""
            CREATE TABLE IF NOT EXISTS {name} ({to_ddl(table.types)})
            USING parquet OPTIONS (partitionOverwriteMode 'dynamic'{codec_option})
            {partition_clause if table.partition_by else ""}
            LOCATION {literal(folder)}
        """)
        if table.partition_by and self._files.children(folder):
            self.spark.catalog.recoverPartitions(name)
