"""Warehouse storage: a directory with one Parquet table per model."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shoplake.sources.files import Location
from shoplake.sources.scratch import new_scratch_path
from shoplake.sources.table import StoredTable


@dataclass(frozen=True, kw_only=True)
class TableSpec:
    """The name, schema and partitioning of a warehouse table; see :class:`StoredTable`."""

    name: str
    schema: str
    partition_by: tuple[str, ...] = ()
    dated_by: str | None = None


class Warehouse:
    """Tables under one root path, each in its own subdirectory. Directories prefixed with ``_`` hold job metadata."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.location = Location(spark, path)

    @classmethod
    def fresh(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in a new scratch directory."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def __getitem__(self, spec: TableSpec) -> StoredTable:
        table_dir = self.location / spec.name
        metadata_dir = self.location / "_tables" / spec.name
        return StoredTable(
            table_dir,
            spec.schema,
            spec.partition_by,
            notes=metadata_dir,
            dated_by=spec.dated_by,
        )

    def store(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df`` and read it back."""
        table = self[spec]
        table.overwrite(df)
        return table.read()

    def create_views(self, *specs: TableSpec) -> None:
        """Register each table as a temporary view of the same name."""
        for spec in specs:
            self[spec].read().createOrReplaceTempView(spec.name)
