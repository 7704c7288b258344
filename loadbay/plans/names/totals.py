"""Jobs that copy the names table and maintain its aggregate totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.operators.aggregates import group_sum
from loadbay.operators.columns import conform_schema
from loadbay.operators.routing import union_tagged
from loadbay.plans.names.lines import parse_valid_names
from loadbay.plans.transfers import export_table, load_csv
from loadbay.schemas import GENDER_TOTALS, NAMES
from loadbay.scratch import materialize
from loadbay.sinks.csv import read_export
from loadbay.sinks.progress import NO_OP_PROGRESS, Progress
from loadbay.sinks.tables import replace_table, get_table_location, table_replacement
from loadbay.sources.tables import scan_table
from loadbay.sources.text import HeaderSpec
from loadbay.storage import Storage

# Stored inside each version of the totals table and hidden from its readers, so that the totals
# and the manifest of merged files are updated atomically.
_MERGED_PATHS = "_merged/paths"


def sum_counts_by_gender(names: DataFrame) -> DataFrame:
    """Return the total count for each gender."""
    return group_sum(names, ["gender"], "count")


def copy_and_summarize(
    spark: SparkSession,
    source: str,
    copy: str,
    totals: str,
    progress: Progress = NO_OP_PROGRESS,
) -> None:
    """Append the rows of a names table to ``copy`` and its total count per gender to ``totals``."""
    # Both writes share one file listing. Re-reading two columns is cheaper than caching all rows.
    names = conform_schema(scan_table(spark, source), NAMES.toNullable())
    progress.append(
        "copy",
        {
            copy: names,
            totals: conform_schema(sum_counts_by_gender(names), GENDER_TOTALS),
        },
    )


def load_to_export(
    spark: SparkSession,
    folder: str,
    namespace: str,
    export_folder: str,
    header: HeaderSpec = True,
    progress: Progress = NO_OP_PROGRESS,
) -> DataFrame:
    """Load name files, then copy, aggregate and export the table. Returns each stage's totals.

    The tables are ``names``, ``copied_table`` and ``aggregated_table`` in the namespace. A failed
    stage stops the downstream stages. With saved progress, a restart skips completed stages.
    """
    names = f"{namespace}.names"
    copy = f"{namespace}.copied_table"
    totals = f"{namespace}.aggregated_table"
    progress.step(
        "load", lambda: load_csv(spark, folder, names, NAMES, header, progress)
    )
    progress.step(
        "copy", lambda: copy_and_summarize(spark, names, copy, totals, progress)
    )
    progress.step("export", lambda: export_table(spark, names, export_folder))
    totals_by_stage = {
        "loaded": sum_counts_by_gender(spark.table(names)),
        "copied": sum_counts_by_gender(spark.table(copy)),
        "totals": spark.table(totals),
        "exported": sum_counts_by_gender(read_export(spark, export_folder, NAMES)),
    }
    return union_tagged(totals_by_stage, "stage")


def _merge_totals(names: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    subtotals = names.select("name", "gender", F.lit(1).alias("row_count"), "count")
    if totals is not None:
        subtotals = subtotals.unionByName(
            totals.withColumnRenamed("total_count", "count")
        )
    return subtotals.groupBy("name", "gender").agg(
        F.sum("row_count").alias("row_count"), F.sum("count").alias("total_count")
    )


def start_name_totals(names: DataFrame, table: str) -> None:
    """Rebuild the table of totals per name and gender from stored rows."""
    replace_table(_merge_totals(names), table)


def merge_name_files(files: DataFrame, table: str) -> None:
    """Add the valid lines of name files to the stored totals, skipping already merged paths."""
    spark = files.sparkSession
    merged_paths = files.select("path").limit(0)
    if Storage(spark).exists(
        manifest_path := f"{get_table_location(spark, table)}/{_MERGED_PATHS}"
    ):
        merged_paths = scan_table(spark, manifest_path)
    new_paths = materialize(
        files.select("path").join(merged_paths, "path", "left_anti")
    )
    if new_paths.isEmpty():
        return
    names = parse_valid_names(files.join(new_paths, "path", "left_semi"))
    with table_replacement(spark, table) as folder:
        _merge_totals(names, scan_table(spark, table)).write.parquet(folder)
        merged_paths.unionByName(new_paths).write.parquet(f"{folder}/{_MERGED_PATHS}")
