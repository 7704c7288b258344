import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from loadbay.schemas import NAMES
from loadbay.sinks import tables
from loadbay.sinks.keyed import UpsertTable
from loadbay.sinks.progress import SavedProgress
from loadbay.sources.tables import scan_table
from loadbay.storage import Storage, plain_path
from tests.support import SimulatedFailure, assert_rows, make_df, make_failing_progress


def inject_task_failure(df):
    """Return a DataFrame with the same schema that fails after other tasks have written rows."""
    return df.filter(F.assert_true(F.col("id") != 7, "lost").isNull())


def make_id_rows(*ids):
    return [(row_id,) for row_id in ids]


def test_append_creates_namespace_and_table_and_matches_columns_by_name(spark, work):
    table = f"{work.namespace}_new.names"
    tables.append_table(make_df(spark, [("Ada", "F", 1)], NAMES), table)
    reordered_df = make_df(
        spark, [("2", "M", "Bo")], "count STRING, gender STRING, name STRING"
    )
    tables.append_table(reordered_df, table, NAMES)
    assert_rows(spark.table(table), [("Ada", "F", 1), ("Bo", "M", 2)])


def test_new_table_uses_declared_schema_and_column_order(spark, work):
    df = make_df(spark, [("2", "M", "Bo")], "count STRING, gender STRING, name STRING")
    tables.append_table(df, work.table("names"), NAMES)
    assert spark.table(work.table("names")).schema == NAMES.toNullable()


@pytest.mark.parametrize(
    "columns", [["id AS other"], ["id", "id AS extra"], ["string(id) AS id"]]
)
def test_write_rejects_schema_mismatch(spark, work, columns):
    table = work.copy_of(spark.range(1), "ids")
    for write in (tables.append_table, tables.replace_table):
        with pytest.raises(tables.SchemaMismatchError):
            write(spark.range(5).selectExpr(*columns), table)
    assert_rows(spark.table(table), make_id_rows(0))


@pytest.mark.parametrize("write", [tables.append_table, tables.replace_table])
def test_failed_write_leaves_table_unchanged(spark, work, write):
    table = work.copy_of(spark.range(1), "ids")
    with pytest.raises(SparkRuntimeException, match="lost"):
        write(inject_task_failure(spark.range(8, numPartitions=8)), table)
    spark.catalog.refreshTable(table)
    assert_rows(spark.table(table), make_id_rows(0))


def test_table_supports_self_overwrite_then_append(spark, tmp_path, work):
    namespace = f"{work.namespace}_spaced"
    tables.create_namespace(spark, namespace, str(tmp_path / "it's 100% here"))
    table = f"{namespace}.ids"
    tables.append_table(spark.range(2), table)
    for _ in range(2):
        shifted_df = spark.table(table).selectExpr("id + 10 AS id", "'moved' AS note")
        result_df = tables.replace_table(shifted_df, table, notes=["note"])
    assert_rows(result_df, [(20, "moved"), (21, "moved")])
    tables.append_table(spark.range(1), table)
    assert_rows(spark.table(table), make_id_rows(0, 20, 21))


def test_replace_table_invalidates_old_path_and_omits_note_columns_from_files(
    spark, work
):
    table = work.copy_of(spark.range(2), "ids")
    original_location = tables.get_table_location(spark, table)
    assert_rows(scan_table(spark, original_location), make_id_rows(0, 1))
    tables.replace_table(
        spark.range(1).withColumn("note", F.lit("new")), table, notes=["note"]
    )
    with pytest.raises(ValueError, match="read it by name"):
        scan_table(spark, original_location)
    assert_rows(
        scan_table(spark, tables.get_table_location(spark, table)), make_id_rows(0)
    )


def test_replace_partitions_overwrites_only_affected_partitions(spark, work):
    table = work.table("parts")
    schema = "id INT, part STRING"
    initial_rows = [(1, "kept"), (2, "a/b=c"), (3, "emptied")]
    tables.replace_partitions(make_df(spark, initial_rows, schema), table, "part")
    replacement_df = make_df(spark, [(4, "a/b=c"), (5, "new")], schema)
    tables.replace_partitions(
        replacement_df, table, "part", covering=["emptied", "unknown"]
    )
    assert_rows(spark.table(table), [(1, "kept"), (4, "a/b=c"), (5, "new")])
    with pytest.raises(ValueError, match="is partitioned"):
        tables.replace_table(replacement_df, table)


def test_failed_overwrite_leaves_all_partitions_unchanged(spark, work):
    table = work.table("parts")
    df = spark.range(8, numPartitions=8).selectExpr("id", "id % 2 AS part")
    tables.replace_partitions(df.filter("id < 2"), table, "part")
    with pytest.raises(SparkRuntimeException, match="lost"):
        tables.replace_partitions(inject_task_failure(df), table, "part")
    spark.catalog.refreshTable(table)
    assert_rows(spark.table(table), [(0, 0), (1, 1)])


def test_rejects_non_parquet_target_table(spark, work):
    table = work.table("ids")
    spark.range(1).write.format("orc").saveAsTable(table)
    with pytest.raises(ValueError, match="not a Parquet table"):
        tables.replace_table(spark.range(2), table)
    with pytest.raises(ValueError, match="not a Parquet table"):
        SavedProgress(spark, work.folder("progress")).append(
            "load", {table: spark.range(2)}
        )
    assert_rows(spark.table(table), make_id_rows(0))


def test_superseded_paths_cover_all_but_current_files(spark, tmp_path, work):
    namespace = f"{work.namespace}_local"
    tables.create_namespace(spark, namespace, str(tmp_path))
    unpartitioned = f"{namespace}.plain"
    partitioned = f"{namespace}.parted"
    tables.append_table(spark.range(2), unpartitioned)
    assert tables.superseded_paths(spark, unpartitioned) == []
    for partition in (0, 1, 1):
        tables.replace_table(spark.range(2), unpartitioned)
        tables.replace_partitions(
            spark.range(2).withColumn("part", F.lit(partition)), partitioned, "part"
        )
    for table in (unpartitioned, partitioned):
        superseded = tuple(tables.superseded_paths(spark, table))
        all_files = (
            f"file:{p}"
            for p in (tmp_path / table.rpartition(".")[2]).rglob("*.parquet")
        )
        current_files = {path for path in all_files if not path.startswith(superseded)}
        assert superseded and current_files == set(
            map(plain_path, spark.table(table).inputFiles())
        )


def test_interrupted_append_resumes_from_staged_data(spark, work):
    first_table = work.table("first")
    second_table = work.table("second")
    progress_dir = work.folder("progress")
    with pytest.raises(SimulatedFailure):
        batches = {first_table: spark.range(2), second_table: spark.range(2)}
        make_failing_progress(spark, progress_dir, second_table).append("load", batches)
    assert (spark.table(first_table).count(), spark.table(second_table).count()) == (
        2,
        0,
    )
    for _ in range(2):
        changed_input = {first_table: spark.range(9), second_table: spark.range(9)}
        SavedProgress(spark, progress_dir).append("load", changed_input)
        assert_rows(spark.table(first_table), make_id_rows(0, 1))
        assert_rows(spark.table(second_table), make_id_rows(0, 1))


def test_append_interrupted_between_file_moves_resumes_without_duplicates(
    spark, work, monkeypatch
):
    table = work.table("ids")
    progress = SavedProgress(spark, work.folder("progress"))
    original_move = Storage.move

    def move_first_file_only(storage, source, destination):
        if "part-00000" not in source:
            raise SimulatedFailure
        original_move(storage, source, destination)

    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(Storage, "move", move_first_file_only)
        progress.append("load", {table: spark.range(8, numPartitions=4)})
    progress.append("load", {table: spark.range(8, numPartitions=4)})
    assert_rows(spark.table(table), make_id_rows(*range(8)))


def test_staging_failure_commits_no_rows(spark, work):
    first_table = work.table("first")
    second_table = work.table("second")
    progress = SavedProgress(spark, work.folder("progress"))
    df = spark.range(8, numPartitions=8)
    with pytest.raises(SparkRuntimeException, match="lost"):
        progress.append(
            "load", {first_table: df, second_table: inject_task_failure(df)}
        )
    assert spark.table(first_table).isEmpty()
    progress.append("load", {first_table: df, second_table: df})
    assert (spark.table(first_table).count(), spark.table(second_table).count()) == (
        8,
        8,
    )


def test_loads_with_separate_progress_dirs_append_independently(spark, work):
    for load_name in ("monday", "tuesday"):
        SavedProgress(spark, work.folder(load_name)).append(
            "load", {work.table("ids"): spark.range(1)}
        )
    assert_rows(spark.table(work.table("ids")), make_id_rows(0, 0))


def make_versioned_df(spark, row_count, version):
    return spark.range(row_count).selectExpr(
        "nullif(id, 0) AS id", f"{version} AS version"
    )


def test_upsert_preserves_base_files_and_is_idempotent(spark, work):
    table = UpsertTable(work.table("keyed"), ["id"], ["version"])
    table.fill(make_versioned_df(spark, 3000, 1))
    base_files = spark.table(table.base).inputFiles()
    for batch_name, version in (("first", 2), ("first", 2), ("outdated", 0)):
        table.upsert(
            make_versioned_df(spark, 200, version),
            SavedProgress(spark, work.folder(batch_name)),
        )
    assert_rows(
        spark.table(table.name), [(n or None, 2 if n < 200 else 1) for n in range(3000)]
    )
    assert scan_table(spark, table.base).inputFiles() == base_files
    assert scan_table(spark, table.delta).count() == 400


def test_large_delta_is_compacted_without_changing_rows(spark, work):
    table = UpsertTable(work.table("keyed"), ["id"], ["version"])
    table.fill(make_versioned_df(spark, 10, 1))
    table.upsert(make_versioned_df(spark, 3, 2))
    table.fill(make_versioned_df(spark, 12, 0))
    expected = list(
        zip([None, *range(1, 12)], [2] * 3 + [1] * 7 + [0] * 2, strict=True)
    )
    assert spark.table(table.delta).isEmpty()
    assert_rows(spark.table(table.base), expected)
    table.upsert(make_versioned_df(spark, 3, 2))
    assert_rows(spark.table(table.name), expected)
