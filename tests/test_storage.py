from datetime import date
from pathlib import Path
from urllib.parse import urlsplit

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import asc, desc, lit, spark_partition_id

from hailyard.session import run_concurrently, scoped_settings, scratch_folder
from hailyard.storage.database import Database
from hailyard.storage.exports import write_even_files, write_sorted_files
from hailyard.storage.files import move
from hailyard.storage.merge import KeyedTable, append_new_rows
from hailyard.storage.scratch import working_tables
from hailyard.storage.warehouse import Table, Warehouse
from tests.samples import at, make_dataframe
from tests.support import get_executed_plan, collect_sorted_tuples


def test_scratch_folder_is_under_configured_checkpoint_dir(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(spark.conf, "get", {"spark.checkpoint.dir": str(tmp_path)}.get)
    assert Path(scratch_folder(spark, "work")).parent == tmp_path


def test_cluster_requires_explicit_checkpoint_dir_and_jdbc_url(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", {}.get)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(spark, "work")
    with pytest.raises(RuntimeError, match="spark.hailyard.jdbc.url"):
        Database.from_session(spark)


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, lambda: "second") == [
        3,
        "second",
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)


def test_refill_overwrites_only_specified_partitions(spark, warehouse):
    table = warehouse.table("t", ["p"])
    table.append(
        make_dataframe(
            spark, "p int, v string", [(1, "a"), (2, "b"), (3, "c"), (None, "d")]
        )
    )
    table.refill(
        make_dataframe(spark, "v string, p int", [("new", 1)]),
        partitions=[(1,), (None,), (7,)],
    )
    assert collect_sorted_tuples(table.read()) == [("b", 2), ("c", 3), ("new", 1)]


def test_replace_overwrites_all_rows_and_schema(spark, warehouse):
    table = warehouse.table("t", ["p"])
    table.replace(make_dataframe(spark, "p int, v string", [(1, "a"), (2, "b")]))
    assert collect_sorted_tuples(
        table.replace(make_dataframe(spark, "p int, n int", [(2, 5)]))
    ) == [(2, 5)]
    assert (
        collect_sorted_tuples(table.replace(make_dataframe(spark, "p int, n int", [])))
        == []
    )


@pytest.mark.parametrize("keys", [[], ["p"]])
def test_replace_preserves_rows_on_failure_and_recovers_after_interruption(
    spark, warehouse, monkeypatch, keys
):
    table = warehouse.table("t", keys)
    new_df = make_dataframe(spark, "v int, p string", [(2, "x:y"), (3, None)])
    table.replace(make_dataframe(spark, "v int, p string", [(1, "old")]))
    with pytest.raises(PySparkException, match="DIVIDE_BY_ZERO"):
        table.replace(spark.range(2).selectExpr("int(1 / id) AS v", "'new' AS p"))
    assert collect_sorted_tuples(table.read()) == [(1, "old")]

    def move_then_interrupt(*args):
        move(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr("hailyard.storage.warehouse.move", move_then_interrupt)
        table.replace(new_df)
    assert collect_sorted_tuples(
        table.ensure(new_df.schema).read()
    ) == collect_sorted_tuples(new_df)


def test_working_tables_are_deleted_on_context_exit(spark):
    with working_tables(spark, "work") as materialize:
        files = [
            Path(urlsplit(path).path)
            for path in materialize(spark.range(3)).inputFiles()
        ]
        assert files and all(map(Path.exists, files))
    assert not any(map(Path.exists, files))


def test_ensure_registers_existing_table_missing_from_catalog(spark, warehouse):
    df = make_dataframe(spark, "v int, day date", [(1, date(2019, 1, 1)), (2, None)])
    warehouse.table("t", ["day"]).append(df)
    unregistered_table = Warehouse(
        spark, f"{warehouse.schema}_later", warehouse.folder
    ).table("t", ["day"])
    assert collect_sorted_tuples(
        unregistered_table.ensure(df.schema).read()
    ) == collect_sorted_tuples(df)


@pytest.mark.parametrize("from_a_stream", [False, True])
def test_skewed_partition_is_written_by_multiple_tasks(spark, warehouse, from_a_stream):
    source_session = spark
    if from_a_stream:
        source_session = spark.newSession()
        source_session.conf.set("spark.sql.adaptive.enabled", "false")
    table = warehouse.table("t", ["p"])
    with scoped_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k"}
    ):
        table.append(
            source_session.range(0, 300_000, numPartitions=8).selectExpr(
                "id", "if(id % 3 = 0, 0, id % 20) AS p"
            )
        )
    assert sum("/p=0/" in path for path in table.read().inputFiles()) > 2


def test_append_new_rows_inserts_each_new_key_from_first_file_including_duplicates(
    spark, warehouse
):
    table = warehouse.table("t")
    schema = "k string, file string"
    table.append(make_dataframe(spark, schema, [("stored", "z")]))
    batch_df = make_dataframe(
        spark,
        schema,
        [("stored", "a"), ("twice", "a"), ("twice", "a"), ("twice", "b"), ("new", "b")],
    )
    for _ in range(2):
        append_new_rows(table, batch_df, "k", "file", lit(True))
        assert collect_sorted_tuples(table.read()) == [
            ("new", "b"),
            ("stored", "z"),
            ("twice", "a"),
            ("twice", "a"),
        ]


def test_upsert_replaces_by_key_without_rewriting_other_partitions(spark, warehouse):
    keyed_table = KeyedTable.by_id_range(warehouse, "t", range_size=10)
    keyed_table.upsert(
        make_dataframe(
            spark,
            "id int, v string",
            [(1, "old"), (2, "kept"), (55, "far"), (None, "old")],
        )
    )
    unaffected_files = {
        path for path in keyed_table.read().inputFiles() if "key_bucket=5" in path
    }
    keyed_table.upsert(
        make_dataframe(
            spark, "id int, v string", [(1, "new"), (3, "added"), (None, "new")]
        )
    )
    assert collect_sorted_tuples(keyed_table.read()) == [
        (1, "new"),
        (2, "kept"),
        (3, "added"),
        (55, "far"),
        (None, "new"),
    ]
    assert unaffected_files and unaffected_files <= set(keyed_table.read().inputFiles())


@pytest.mark.parametrize("prefer_greatest", [False, True])
def test_upsert_does_not_rewrite_files_for_new_keys_or_unchanged_rows(
    spark, warehouse, prefer_greatest
):
    keyed_table = KeyedTable.by_id_range(warehouse, "t", range_size=10)
    order_by = [desc("v")] * prefer_greatest
    keyed_table.upsert(
        make_dataframe(spark, "id int, v int", [(1, 1), (2, None), (11, 1)]), order_by
    )
    initial_files = set(keyed_table.read().inputFiles())
    keyed_table.upsert(
        make_dataframe(spark, "id int, v int", [(2, None), (3, 1), (12, 1)]), order_by
    )
    assert initial_files < set(keyed_table.read().inputFiles())
    keyed_table.upsert(
        make_dataframe(spark, "id int, v int", [(4, 1), (11, 2), (13, 1)]), order_by
    )
    assert initial_files & set(keyed_table.read().inputFiles()) == {
        path for path in initial_files if "key_bucket=0" in path
    }
    assert collect_sorted_tuples(keyed_table.read()) == [
        (1, 1),
        (2, None),
        (3, 1),
        (4, 1),
        (11, 2),
        (12, 1),
        (13, 1),
    ]


def test_upsert_compares_batch_with_table_only_once(spark, warehouse, monkeypatch):
    keyed_table = KeyedTable.by_id_range(warehouse, "t", range_size=10)
    original_write = Table.write_files
    plans = []
    keyed_table.upsert(
        make_dataframe(spark, "id int, v string", [(1, "old"), (2, "kept")])
    )

    def write_spy(table, rows, folder):
        plans.append(rows._jdf.queryExecution().optimizedPlan().toString())
        original_write(table, rows, folder)

    monkeypatch.setattr(Table, "write_files", write_spy)
    keyed_table.upsert(
        make_dataframe(
            spark, "id int, v string", [(1, None), (11, "added"), (None, "added")]
        )
    )
    (rewrite_plan,) = plans
    # A cached plan is final once it has been materialized.
    assert (
        "InMemoryRelation" in rewrite_plan and "isFinalPlan=false" not in rewrite_plan
    )
    assert collect_sorted_tuples(keyed_table.read()) == [
        (1, None),
        (2, "kept"),
        (11, "added"),
        (None, "added"),
    ]


def test_upsert_handles_empty_batch_and_truncated_partition(spark, warehouse):
    keyed_table = KeyedTable.by_id_range(warehouse, "t")
    keyed_table.upsert(make_dataframe(spark, "id int, v string", [(1, "old")]))
    keyed_table.table.empty_partition((0,))
    keyed_table.upsert(make_dataframe(spark, "id int, v string", []))
    keyed_table.upsert(make_dataframe(spark, "id int, v string", [(2, "new")]))
    assert collect_sorted_tuples(keyed_table.read()) == [(2, "new")]


def test_upsert_interrupted_during_publish_loses_no_data(spark, warehouse, monkeypatch):
    keyed_table = KeyedTable.by_id_range(warehouse, "t")
    keyed_table.upsert(
        make_dataframe(spark, "id int, v string", [(1, "old"), (2, "bystander")])
    )

    def truncate_then_interrupt(table, rows):
        table.empty_partition((0,))
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "refill", truncate_then_interrupt)
        keyed_table.upsert(make_dataframe(spark, "id int, v string", [(1, "new")]))
    assert keyed_table.table.read().isEmpty()
    keyed_table.upsert(make_dataframe(spark, "id int, v string", [(3, "next")]))
    assert collect_sorted_tuples(keyed_table.read()) == [
        (1, "new"),
        (2, "bystander"),
        (3, "next"),
    ]


def test_upsert_interrupted_before_moving_unchanged_rows_loses_no_data(
    spark, warehouse, monkeypatch
):
    keyed_table = KeyedTable.by_id_range(warehouse, "t")
    keyed_table.upsert(
        make_dataframe(spark, "id int, v string", [(1, "old"), (2, "bystander")])
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Table, "take_files", lambda *_: 1 / 0)
        keyed_table.upsert(make_dataframe(spark, "id int, v string", [(1, "new")]))
    assert collect_sorted_tuples(keyed_table.read()) == [(1, "new"), (2, "bystander")]


def test_write_even_files_overwrites_output_and_reports_file_stats(spark, tmp_path):
    for _ in range(2):
        file_stats = write_even_files(
            spark.range(1000), str(tmp_path / "out"), 4
        ).collect()
    files = sorted((tmp_path / "out").glob("part-*"))
    expected_stats = [
        (n, pq.read_metadata(path).num_rows, path.stat().st_size, 1000)
        for n, path in enumerate(files, 1)
    ]
    assert file_stats == expected_stats and len(files) == 4
    assert all(abs(row.row_count - 250) <= 4 for row in file_stats)


def test_write_even_files_avoids_shuffle_for_small_file_count(
    spark, tmp_path, monkeypatch
):
    original_write = DataFrameWriter.parquet
    plans = []

    def write_spy(writer, *args, **options):
        plans.append(get_executed_plan(writer._df))
        original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    report_df = write_even_files(
        spark.range(1000, numPartitions=7), str(tmp_path / "out"), 4
    )
    assert report_df.count() == 4
    assert plans and not any("Exchange" in plan for plan in plans)


@pytest.mark.parametrize("files, tasks", [(1, 5), (3, 60), (4, 1), (20, 1)])
def test_write_even_files_preserves_duplicates_and_nulls(spark, tmp_path, files, tasks):
    df = spark.range(60, numPartitions=tasks).selectExpr(
        "if(id < 50, 7, null) AS share", "array('é') AS `a.b`"
    )
    report_df = write_even_files(df, str(tmp_path / "out"), files)
    assert (
        collect_sorted_tuples(report_df.select("row_count")) == [(60 // files,)] * files
    )
    written_df = spark.read.parquet(str(tmp_path / "out"))
    assert written_df.dtypes == df.dtypes and collect_sorted_tuples(
        written_df
    ) == collect_sorted_tuples(df)


def test_export_refuses_to_overwrite_non_export_files(spark, tmp_path):
    notes_path = tmp_path / "notes.txt"
    notes_path.write_text("keep")
    for target in (tmp_path, notes_path):
        with pytest.raises(FileExistsError, match="other than an earlier export"):
            write_even_files(spark.range(9), str(target), 2)
    assert notes_path.read_text() == "keep"


def test_write_sorted_files_splits_skewed_sort_key_across_files(spark, tmp_path):
    df = spark.range(9000).selectExpr("if(id % 3 = 0, id, 4500) AS v")
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        exported_df = write_sorted_files(df, str(tmp_path / "out"), [asc("v")])
    rows_by_file = [
        pq.read_table(urlsplit(path).path).to_pylist()
        for path in sorted(exported_df.inputFiles())
    ]
    written_rows = [
        (row["row_no"], row["v"]) for file_rows in rows_by_file for row in file_rows
    ]
    assert written_rows == list(enumerate(sorted(row.v for row in df.collect()), 1))
    assert max(map(len, rows_by_file)) < 4000


@pytest.fixture(scope="module")
def database(spark):
    return Database.from_session(spark)


def test_database_supports_replace_and_append_and_rejects_duplicate_create(
    spark, database
):
    first_df = make_dataframe(spark, "n int", [(1,)])
    second_df = make_dataframe(spark, "n int", [(2,), (None,)])
    database.create("modes", second_df)
    database.replace("modes", first_df)
    database.append("modes", second_df)
    with pytest.raises(AnalysisException, match="already exists"):
        database.create("modes", first_df)
    assert collect_sorted_tuples(database.read_table("modes")) == [(1,), (2,), (None,)]
    assert collect_sorted_tuples(
        database.query('SELECT MAX("n") AS most FROM modes')
    ) == [(2,)]


def test_failed_database_replace_preserves_existing_table(spark, database):
    database.replace("lasting", spark.range(3))
    with pytest.raises(PySparkException, match="DIVIDE_BY_ZERO"):
        database.replace("lasting", spark.range(2).selectExpr("1 / id AS id"))
    assert database.count("lasting") == 3


def test_parallel_read_balances_partitions_using_database_row_counts(spark, database):
    df = spark.range(700).selectExpr("nullif(id % 100, 0) AS k")
    database.replace("counted", df)
    stored_df = database.read_in_parallel("counted", "k")
    assert collect_sorted_tuples(stored_df) == collect_sorted_tuples(df)
    assert (
        max(
            size
            for _, size in stored_df.groupBy(spark_partition_id()).count().collect()
        )
        < 120
    )


def test_partitioned_read_returns_every_row_once(spark, database):
    timestamps = [
        None,
        "2007-01-01",
        "2019-03-10 02:30:00",
        "2019-03-10 02:30:00",
        "2019-11-03 01:30:00",
        "2047-01-01",
    ]
    df = make_dataframe(
        spark,
        "t timestamp_ntz, text string",
        [(at(timestamp), " é ") for timestamp in timestamps],
    )
    database.replace("split", df)
    assert collect_sorted_tuples(
        database.read_table("split", "t", database.even_cut_points(df, "t"))
    ) == collect_sorted_tuples(df)


def test_database_replace_leaves_no_duplicates_after_task_retry(
    spark, database, monkeypatch
):
    original_write = DataFrameWriter.jdbc
    duplicate_writes = []

    def duplicate_first_write(writer, url, table, mode, properties):
        original_write(writer, url, table, mode, properties)
        if not duplicate_writes:
            duplicate_writes.append(
                original_write(writer, url, table, "append", properties)
            )

    monkeypatch.setattr(DataFrameWriter, "jdbc", duplicate_first_write)
    assert database.replace("retried", spark.range(5)) == database.count("retried") == 5


def test_database_upsert_matches_null_keys(spark, database):
    database.upsert(
        "keyed",
        make_dataframe(spark, "k int, v int", [(1, 1), (2, 1), (None, 1)]),
        ["k"],
    )
    database.upsert(
        "keyed",
        make_dataframe(spark, "k int, v int", [(2, 2), (3, 2), (None, 2)]),
        ["k"],
    )
    assert collect_sorted_tuples(database.read_table("keyed")) == [
        (1, 1),
        (2, 2),
        (3, 2),
        (None, 2),
    ]
