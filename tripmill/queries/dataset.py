"""Read a directory of input tables, each a Parquet file or directory named `{table}.parquet`."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tripmill.frames import to_ddl
from tripmill.plans.cleaning import union_by_service, clean_all_trips
from tripmill.services import SERVICES, Service
from tripmill.sources.csv_files import ZONE_TYPES

_HEADER_TYPES = {"file_name": "string", "header_line": "string"}
_LINE_TYPES = {"line_id": "bigint", "file_name": "string", "line_text": "string"}


class Dataset:
    """Reads the input tables with explicit schemas."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self.folder = data_dir

    def raw(self, service: Service) -> DataFrame:
        """Read `{service}_raw`: the feed columns and file key of all monthly files."""
        return self._read(f"{service.name}_raw", service.lake_types)

    def reissues(self, service: Service) -> DataFrame:
        """Read `{service}_reissues`: a later delivery of complete files, reissued or new."""
        return self._read(f"{service.name}_reissues", service.lake_types)

    def zones(self) -> DataFrame:
        """Read `zone_lookup`: one row per zone ID."""
        return self._read("zone_lookup", ZONE_TYPES)

    def feed_archive(self) -> tuple[DataFrame, DataFrame]:
        """Read `feed_files` and `feed_lines`: the headers and lines of published CSV files."""
        return self._read("feed_files", _HEADER_TYPES), self._read(
            "feed_lines", _LINE_TYPES
        )

    def feed_reissues(self) -> tuple[DataFrame, DataFrame]:
        """Read `feed_reissue_files` and `feed_reissue_lines`: a later delivery of complete CSVs."""
        headers = self._read("feed_reissue_files", _HEADER_TYPES)
        return headers, self._read("feed_reissue_lines", _LINE_TYPES)

    def trips(self, services: Sequence[Service] = SERVICES) -> DataFrame:
        """Return the cleaned trips that loading the given services would store."""
        return clean_all_trips({service: self.raw(service) for service in services})

    def per_service(
        self,
        transform: Callable[[DataFrame, Service], DataFrame],
        services: Sequence[Service] = SERVICES,
    ) -> DataFrame:
        """Transform each service's raw rows and union them with a leading `service` column."""
        return union_by_service(
            {service: transform(self.raw(service), service) for service in services}
        )

    def _read(self, table: str, schema: Mapping[str, str]) -> DataFrame:
        return self.spark.read.schema(to_ddl(schema)).parquet(
            f"{self.folder}/{table}.parquet"
        )
