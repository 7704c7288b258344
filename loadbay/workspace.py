"""A scratch namespace and folder for running a job without modifying real targets."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from loadbay.schemas import DATASET_SCHEMAS
from loadbay.scratch import new_scratch_path
from loadbay.sinks.tables import append_table, create_namespace
from loadbay.sources.tables import dataset_path
from loadbay.storage import Storage


class Workspace:
    """Provides table names and folder paths that are unique to a run."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._root = new_scratch_path(spark)

    @cached_property
    def namespace(self) -> str:
        name = f"trial_{self._root.rpartition('/')[2]}"
        create_namespace(self._spark, name, self.folder("tables"))
        return name

    def folder(self, name: str) -> str:
        return f"{self._root}/{name}"

    def table(self, name: str) -> str:
        """Return a qualified table name in this workspace, without creating the table."""
        return f"{self.namespace}.{name}"

    def copy_of(self, df: DataFrame, name: str) -> str:
        """Write ``df`` to a scratch table that a job can safely modify."""
        append_table(df, self.table(name))
        return self.table(name)

    def attach(self, data_dir: str, name: str) -> str:
        """Register a dataset as an external table without copying it. Treat it as read-only."""
        path = Storage(self._spark).absolute(dataset_path(data_dir, name))
        self._spark.catalog.createTable(
            self.table(name), path, "parquet", DATASET_SCHEMAS[name]
        )
        return self.table(name)
