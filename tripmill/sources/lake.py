"""The Parquet lake of raw rows: `{root}/{service}/file_year=.../file_month=...`."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, map_keys

from tripmill.frames import validate_schema, to_ddl
from tripmill.months import Month
from tripmill.runtime import unsorted_writes
from tripmill.services import ADDED_COLUMNS, FILE_KEY, FILE_KEY_TYPES, Service
from tripmill.sources.files import FILE_STREAM_OPTIONS, HadoopFileSystem
from tripmill.sources.partitions import partition_path, write_and_find_stale_partitions

QUARANTINE_TYPES = {
    **dict.fromkeys(["file_name", "line_text", "reason", "bad_column"], "string"),
    **FILE_KEY_TYPES,
}


class Lake:
    """Storage for raw rows by service and file month, the zone lookup, and quarantined lines."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

    def folder(self, service: Service) -> str:
        return f"{self.root}/{service.name}"

    def quarantine_folder(self, service: Service) -> str:
        return f"{self.root}/quarantine/{service.name}"

    @property
    def refusal_folder(self) -> str:
        """Parquet folder recording the `file_name` and `refused_at` of unreadable feed files."""
        return f"{self.root}/quarantine/refused_files"

    @property
    def zone_file(self) -> str:
        return f"{self.root}/taxi/zone_lookup.csv"

    def create(self, services: Iterable[Service]) -> None:
        """Create the data and quarantine folders, so services with no data read as empty."""
        fs = HadoopFileSystem(self.spark)
        for service in services:
            fs.make_folder(self.folder(service))
            fs.make_folder(self.quarantine_folder(service))

    def months(self, service: Service) -> list[Month]:
        """List the service's months, oldest first, including any emptied by a later delivery."""
        return list_stored_months(self.spark, self.folder(service))

    def read(self, service: Service) -> DataFrame:
        """Read all years of this service only, using its declared schema."""
        return self.spark.read.schema(to_ddl(service.lake_types)).parquet(
            self.folder(service)
        )

    def read_with_added(self, service: Service) -> DataFrame:
        """Like `read`, plus a map of the undeclared columns in each row's source file."""
        types = service.lake_types | {ADDED_COLUMNS: "map<string, string>"}
        return self.spark.read.schema(to_ddl(types)).parquet(self.folder(service))

    def read_widened(self, service: Service) -> DataFrame:
        """Like `read`, plus each undeclared column as a string, null for files that lack it."""
        df = self.read_with_added(service)
        names = sorted(df.select(explode(map_keys(ADDED_COLUMNS))).distinct().collect())
        added_columns = (df[ADDED_COLUMNS][name].alias(name) for (name,) in names)
        return df.select(*service.lake_types, *added_columns)

    def read_quarantine(self, service: Service) -> DataFrame:
        """Read the service's quarantined lines and their rejection reasons."""
        reader = self.spark.read.schema(to_ddl(QUARANTINE_TYPES))
        return reader.parquet(self.quarantine_folder(service))

    def read_stream(self, service: Service, max_files: int | None = None) -> DataFrame:
        """Stream the service's rows, with at most `max_files` Parquet files per micro-batch."""
        self.create([service])
        reader = self.spark.readStream.options(**FILE_STREAM_OPTIONS)
        if max_files is not None:
            reader = reader.option("maxFilesPerTrigger", max_files)
        return reader.schema(to_ddl(service.lake_types)).parquet(self.folder(service))

    def replace_months(
        self, service: Service, raw_df: DataFrame, months: Iterable[Month] = ()
    ) -> None:
        """Overwrite whole monthly partitions, leaving other months untouched."""
        validate_schema(
            raw_df.drop(ADDED_COLUMNS), service.lake_types, f"the {service.name} lake"
        )
        replace_months(raw_df, self.folder(service), months)


def list_stored_months(spark: SparkSession, folder: str) -> list[Month]:
    """List the months in a partitioned folder using only its directory listing."""
    fs = HadoopFileSystem(spark)

    def list_partitions(parent: str, column: str) -> dict[int, str]:
        return {
            int(entry.name.partition("=")[2]): entry.path
            for entry in fs.children(parent)
            if entry.name.startswith(f"{column}=")
        }

    years = list_partitions(folder, "file_year")
    return sorted(
        Month(year, month)
        for year in years
        for month in list_partitions(years[year], "file_month")
    )


def replace_months(rows: DataFrame, folder: str, months: Iterable[Month] = ()) -> None:
    """Overwrite the monthly partitions in `rows`, and truncate any of `months` that get no rows.

    There is no shuffle: each task writes whichever months are in its input partition.
    """
    spark = rows.sparkSession

    def write(df: DataFrame) -> None:
        writer = df.write.option("partitionOverwriteMode", "dynamic")
        with unsorted_writes(spark):
            writer.parquet(folder, mode="overwrite", partitionBy=list(FILE_KEY))

    HadoopFileSystem(spark).make_folder(folder)
    months_to_replace = set(months).intersection(list_stored_months(spark, folder))
    for month in write_and_find_stale_partitions(
        rows, FILE_KEY, months_to_replace, write
    ):
        empty_df = rows.drop(*FILE_KEY).filter("false")
        empty_df.write.parquet(
            f"{folder}/{partition_path(FILE_KEY, month)}", mode="overwrite"
        )
