from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException

from cuadre.sources.books import Books
from cuadre.sources.catalog import attach_table, create_database
from cuadre.sources.delimited import read_delimited, write_delimited
from cuadre.sources.files import RecordLog
from cuadre.sources.merged import MergedTable, list_superseded_paths
from cuadre.sources.scratch import materialize, release, get_scratch_root
from tests.support.awkward import NAMES
from tests.support.compare import collect_sorted_rows


def test_rejects_source_with_missing_column(spark):
    books = Books(lambda _: spark.createDataFrame([(1,)], "idPuntoVenta int"))
    with pytest.raises(ValueError, match="puntoventa lacks the columns idempresa"):
        books.table("puntoventa")


def test_source_columns_are_cast_and_renamed_to_match_schema(spark):
    books = Books(
        lambda _: spark.createDataFrame(
            [(7, "x", 1)], "IdEmpresa int, x string, idPuntoVenta int"
        )
    )
    assert books.outlets.dtypes == [("idpuntoventa", "bigint"), ("idempresa", "bigint")]


def test_intermediate_tables_are_written_under_scratch_root(spark):
    df = materialize(spark.range(3), "numbers")
    assert all(
        get_scratch_root(spark).removeprefix("file:") in path
        for path in df.inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_rejects_cluster_without_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))


def test_replace_removes_old_partitions_and_columns(spark, lake, configure):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    lake.replace(
        "table", spark.createDataFrame([("a", 1)], "old string, part int"), ["part"]
    )
    lake.replace(
        "table", spark.createDataFrame([(0.5, 2)], "new double, part int"), ["part"]
    )
    assert collect_sorted_rows(lake.read("table")) == [(0.5, 2)]


def test_attach_table_does_not_drop_managed_table(spark, lake):
    create_database(spark, "managed", lake.root)
    spark.range(3).write.saveAsTable("managed.kept")
    with pytest.raises(ValueError, match="not an external table"):
        attach_table(
            spark, "managed", "kept", spark.range(1).schema, lake.path("other")
        )
    assert spark.table("managed.kept").count() == 3


def test_delimited_files_round_trip_special_characters(spark, lake):
    # Synthetic values that CSV writers commonly mangle.
    texts = [
        *NAMES,
        None,
        "a,b",
        "\r",
        "\n",
        "\t",
        'x\\"y',
        '","',
        ' " ',
        "a\x00b",
        "\ufeff",
    ]
    df = spark.createDataFrame(
        [(n, text, text, "2025-01") for n, text in enumerate(texts)],
        "id int, inner string, last string, period string",
    )
    write_delimited(df, lake.root, "period")
    assert collect_sorted_rows(
        read_delimited(spark, lake.root, df.schema)
    ) == collect_sorted_rows(df)


def distinct(rows):
    return rows.distinct()


@pytest.fixture
def open_table(spark, lake):
    """Return a factory that reopens a table of distinct IDs, simulating a later run."""
    return lambda: MergedTable(lake, "ids", spark.range(0).schema, distinct, "id")


def test_small_merge_does_not_rewrite_large_table_files(spark, lake, open_table):
    open_table().merge(spark.range(1000))
    initial_files = set(open_table().read().inputFiles())
    for start in range(998, 1006):
        open_table().merge(spark.range(start, start + 2), mark=str(start))

    table = open_table()
    files = set(table.read().inputFiles())
    assert (collect_sorted_rows(table.read()), table.mark) == (
        [(n,) for n in range(1007)],
        "1005",
    )
    assert initial_files < files and len({Path(file).parent for file in files}) <= 4
    assert list_superseded_paths(lake, "ids")
    assert not any(
        path in file for path in list_superseded_paths(lake, "ids") for file in files
    )
    assert collect_sorted_rows(table.read_matching(spark.range(999, 2000, 7))) == [
        (999,),
        (1006,),
    ]


def test_read_matching_skips_most_files_for_small_batch(spark, open_table, configure):
    configure(
        {"spark.sql.shuffle.partitions": "20", "spark.sql.adaptive.enabled": "false"}
    )
    open_table().merge(spark.range(100_000).repartition(20, "id"))
    matching_df = open_table().read_matching(
        spark.range(3).union(spark.range(99_997, 100_009))
    )
    assert len(matching_df.collect()) == 6
    scan = matching_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 3 * 100_000 / 20


def test_record_log_finds_latest_record_at_any_length(spark, lake):
    for length in range(11):
        log = RecordLog(spark, lake.root)
        assert log.latest == (length or None)
        log.append(length + 1)


def test_release_deletes_only_intermediate_tables(spark, lake):
    scratch_df = materialize(spark.range(3), "numbers")
    lake_df = lake.replace("kept", spark.range(3))
    files = [
        Path(df.inputFiles()[0].removeprefix("file:")) for df in (scratch_df, lake_df)
    ]
    release(scratch_df, lake_df)
    assert [file.exists() for file in files] == [False, True]


def test_failed_merge_leaves_table_unchanged(spark, open_table):
    open_table().merge(spark.range(30), mark="first")
    with pytest.raises(SparkRuntimeException):
        open_table().merge(
            spark.range(60).where("isnull(assert_true(id < 59))"), mark="second"
        )
    assert (open_table().read().count(), open_table().mark) == (30, "first")


def test_rejects_concurrent_writer(spark, open_table):
    first_writer = open_table()
    second_writer = open_table()
    first_writer.merge(spark.range(3))
    with pytest.raises(FileExistsError):
        second_writer.merge(spark.range(9))
    assert open_table().read().count() == 3
