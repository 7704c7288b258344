"""Merge-on-read tables with one row per key, designed for frequent small upserts.

Each table is a view over two physical tables. ``<name>_base`` has one row per key. An upsert only
appends to ``<name>_delta``, so its cost is proportional to the batch size. The view selects the
latest record for each key in the delta and passes all other base rows through. Once the delta
exceeds a set fraction of the base, the two are compacted, at a constant amortized cost per row.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from loadbay.operators.aggregates import latest_per_key
from loadbay.sinks.progress import NO_OP_PROGRESS, Progress
from loadbay.sinks.tables import create_table, replace_table
from loadbay.sources.tables import scan_table

_BASE_ROW_COUNT_KEY = "loadbay.rows"


@dataclass(frozen=True)
class UpsertTable:
    """A table that keeps the latest record per key by ``order``, so upserts are idempotent."""

    name: str
    keys: Sequence[str]
    order: Sequence[str]
    max_delta_share: float = 0.5

    @property
    def base(self) -> str:
        return f"{self.name}_base"

    @property
    def delta(self) -> str:
        return f"{self.name}_delta"

    def fill(self, df: DataFrame) -> None:
        """Create the table from ``df``, or upsert into it if it already exists."""
        spark = df.sparkSession
        if spark.catalog.tableExists(self.name):
            self.upsert(df)
            return
        self._replace_base(latest_per_key(df, self.keys, self.order))
        create_table(spark, self.delta, df.schema)
        spark.sql(self._view_definition(df.columns))

    def upsert(self, df: DataFrame, progress: Progress = NO_OP_PROGRESS) -> None:
        """Append the latest record per key to the delta, and compact if it grows too large."""
        spark = df.sparkSession
        properties_df = spark.sql(
            "SHOW TBLPROPERTIES IDENTIFIER(:name)", {"name": self.base}
        )
        base_row_count = int(dict(properties_df.collect())[_BASE_ROW_COUNT_KEY])
        progress.append(
            "upsert", {self.delta: latest_per_key(df, self.keys, self.order)}
        )
        if (
            scan_table(spark, self.delta).count()
            > self.max_delta_share * base_row_count
        ):
            self.compact(spark)

    def compact(self, spark: SparkSession) -> None:
        """Merge the delta into the base. The view returns the same rows after every step."""
        self.refresh(spark)
        self._replace_base(spark.table(self.name))
        replace_table(spark.table(self.delta).limit(0), self.delta)

    def refresh(self, spark: SparkSession) -> None:
        """Refresh cached table metadata to pick up writes from other sessions."""
        for table in (self.delta, self.base):
            spark.catalog.refreshTable(table)

    def _replace_base(self, df: DataFrame) -> None:
        spark = df.sparkSession
        replace_table(df, self.base)
        properties_clause = f"TBLPROPERTIES ('{_BASE_ROW_COUNT_KEY}' = '{scan_table(spark, self.base).count()}')"
        spark.sql(
            f"ALTER TABLE IDENTIFIER(:name) SET {properties_clause}",
            {"name": self.base},
        )

    def _view_definition(self, columns: Sequence[str]) -> str:
        view, base, delta = (
            _quote_identifiers(t.split("."), ".")
            for t in (self.name, self.base, self.delta)
        )
        join_condition = " AND ".join(
            f"b.{key} <=> d.{key}"
            for key in (_quote_identifiers([k]) for k in self.keys)
        )
        return f"""
            CREATE VIEW {view} AS
            SELECT * FROM {base} b ANTI JOIN {delta} d ON {join_condition}
            UNION ALL
            SELECT winner.* FROM (
                SELECT max_by(struct({_quote_identifiers(columns)}), struct({_quote_identifiers(self.order)})) AS winner
                FROM (
                    SELECT * FROM {base} b SEMI JOIN {delta} d ON {join_condition}
                    UNION ALL SELECT * FROM {delta}
                )
                GROUP BY {_quote_identifiers(self.keys)}
            )
        """


def _quote_identifiers(names: Sequence[str], separator: str = ", ") -> str:
    return separator.join("`" + name.replace("`", "``") + "`" for name in names)
