"""Test creating, replacing and reopening warehouse tables."""

from functools import partial
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql.types import LongType

from churnhouse.model import Table
from churnhouse.operators.columns import MissingColumnsError
from churnhouse.scratch import materialize, get_shared_folder, temporary_folder
from churnhouse.sources.filesystem import Folder
from churnhouse.warehouse.merge import insert_missing
from churnhouse.warehouse.store import Warehouse
from tests.support import create_dataframe, list_data_files, values

UNPARTITIONED_TABLE = Table(
    "plain",
    {"sk": LongType(), "id": LongType()},
    surrogate_key="sk",
    natural_key=("id",),
)
PARTITIONED_TABLE = Table(
    "by_day", {"id": LongType(), "day": LongType()}, partition="day"
)


def reopen_warehouse(warehouse):
    """Open the same location under a new database name to simulate a session with an empty catalog."""
    return Warehouse(warehouse.spark, warehouse.location, f"{warehouse.database}_again")


def test_replace_partitions_overwrites_or_truncates_only_target_partitions(
    spark, warehouse
):
    warehouse.append(
        PARTITIONED_TABLE,
        create_dataframe(spark, [(1, 1), (2, 2), (3, 3), (4, None)], "id int, day int"),
    )
    warehouse.replace_partitions(
        PARTITIONED_TABLE,
        create_dataframe(spark, [(5, 2)], "id int, day int"),
        also=[2, 3, 9],
    )
    for instance in (warehouse, reopen_warehouse(warehouse)):
        assert values(instance.read(PARTITIONED_TABLE)) == [(1, 1), (4, None), (5, 2)]
        assert values(instance.read(PARTITIONED_TABLE, [None, 2]), "id") == [4, 5]
        assert instance.partitions(PARTITIONED_TABLE) == {None, 1, 2, 3}


def test_failed_replace_preserves_existing_data(spark, warehouse):
    warehouse.append(UNPARTITIONED_TABLE, spark.range(3))
    with pytest.raises(PySparkException, match="stopped"):
        warehouse.replace(
            UNPARTITIONED_TABLE,
            spark.range(9).selectExpr("IF(id = 8, raise_error('stopped'), id) AS id"),
        )
    assert values(warehouse.read(UNPARTITIONED_TABLE), "id") == [0, 1, 2]
    warehouse.replace(
        UNPARTITIONED_TABLE, warehouse.read(UNPARTITIONED_TABLE).filter("id > 0")
    )
    assert (
        values(warehouse.read(UNPARTITIONED_TABLE), "id")
        == values(reopen_warehouse(warehouse).read(UNPARTITIONED_TABLE), "id")
        == [1, 2]
    )
    assert [table.name for table in spark.catalog.listTables(warehouse.database)] == [
        "plain"
    ]


def test_publish_overwrites_data_and_schema(spark, warehouse):
    warehouse.publish("report", spark.range(5))
    assert values(
        warehouse.publish("report", spark.sql("SELECT 'new' AS name, 1 AS n"))
    ) == [("new", 1)]


def test_drop_removes_table_from_catalog(spark, warehouse):
    warehouse.append(UNPARTITIONED_TABLE, spark.range(1))
    warehouse.drop(UNPARTITIONED_TABLE)
    assert spark.catalog.listTables(warehouse.database) == []


def test_insert_missing_assigns_increasing_keys_and_is_idempotent(spark, warehouse):
    warehouse.append(
        UNPARTITIONED_TABLE, create_dataframe(spark, [(50, 0)], "sk int, id int")
    )
    assert (
        insert_missing(warehouse, UNPARTITIONED_TABLE, spark.range(20, numPartitions=4))
        == 19
    )
    assert (
        insert_missing(
            reopen_warehouse(warehouse),
            UNPARTITIONED_TABLE,
            spark.range(20, 30, numPartitions=2),
        )
        == 10
    )
    warehouse = Warehouse(spark, warehouse.location)
    files = list_data_files(warehouse, UNPARTITIONED_TABLE)
    rows = values(warehouse.read(UNPARTITIONED_TABLE))
    assert rows[0] == (50, 0)
    assert len({surrogate_key for surrogate_key, _ in rows}) == 30
    assert {natural_key for _, natural_key in rows[20:]} == set(range(20, 30))
    assert (
        insert_missing(warehouse, UNPARTITIONED_TABLE, spark.range(30))
        == insert_missing(warehouse, UNPARTITIONED_TABLE, spark.range(0))
        == 0
    )
    assert list_data_files(warehouse, UNPARTITIONED_TABLE) == files


def test_surrogate_keys_stay_unique_after_crash_between_data_and_metadata_writes(
    spark, warehouse, monkeypatch
):
    original_write = DataFrameWriter.parquet

    def write_then_fail(*args, **kwargs):
        original_write(*args, **kwargs)
        raise InterruptedError

    warehouse.append(UNPARTITIONED_TABLE, spark.range(3))
    assert warehouse.read(UNPARTITIONED_TABLE).count() == 3
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(DataFrameWriter, "parquet", write_then_fail)
        warehouse.append(UNPARTITIONED_TABLE, spark.range(3, 6))
    restarted = Warehouse(spark, warehouse.location)
    assert insert_missing(restarted, UNPARTITIONED_TABLE, spark.range(9)) == 3
    assert len(set(values(restarted.read(UNPARTITIONED_TABLE), "sk"))) == 9


@pytest.mark.parametrize("partition", [None, "day"])
def test_task_retries_do_not_duplicate_rows_or_keys(spark, warehouse, partition):
    def fail_first_attempt(batches):
        for index, batch in enumerate(batches):
            if index == 2 and TaskContext.get().attemptNumber() == 0:
                raise OSError("made up for the test")
            yield batch

    table = Table(
        "keyed",
        {"sk": LongType(), **PARTITIONED_TABLE.columns},
        surrogate_key="sk",
        partition=partition,
    )
    df = spark.range(50_000, numPartitions=2).selectExpr("id", "id % 3 AS day")
    write = (
        partial(warehouse.replace_partitions, rebalance=False)
        if partition
        else warehouse.append
    )
    assert write(table, df.mapInArrow(fail_first_attempt, df.schema)).rows == 50_000
    counts_df = warehouse.read(table).selectExpr(
        "count(*)", "count(DISTINCT id)", "count(DISTINCT sk)"
    )
    assert tuple(counts_df.first()) == (50_000,) * 3


def test_surrogate_keys_are_unique_across_blocks_and_bounded_with_many_tasks(
    spark, warehouse
):
    assert (
        warehouse.append(
            UNPARTITIONED_TABLE, spark.range(16, numPartitions=16)
        ).highest_key
        < 2**26
    )
    warehouse.append(
        UNPARTITIONED_TABLE,
        spark.range(2**22 + 5, numPartitions=1).union(spark.range(5, numPartitions=1)),
    )
    boundary_keys = values(
        warehouse.read(UNPARTITIONED_TABLE).filter(f"id < 16 OR id >= {2**22 - 5}"),
        "sk",
    )
    assert len(set(boundary_keys)) == len(boundary_keys) == 47


def test_surrogate_keys_are_not_reused_after_replace(spark, warehouse):
    warehouse.append(
        UNPARTITIONED_TABLE, create_dataframe(spark, [(50, 0)], "sk int, id int")
    )
    warehouse.replace(
        UNPARTITIONED_TABLE, create_dataframe(spark, [(7, 0)], "sk int, id int")
    )
    warehouse.append(UNPARTITIONED_TABLE, spark.range(1, 2, numPartitions=1))
    assert values(warehouse.read(UNPARTITIONED_TABLE), "sk") == [7, 51]


def test_uncommitted_files_from_killed_job_are_not_published(spark, warehouse):
    warehouse.append(UNPARTITIONED_TABLE, spark.range(1, numPartitions=1))
    (committed_file,) = list_data_files(warehouse, UNPARTITIONED_TABLE)
    orphan_file = (
        committed_file.parent
        / "_temporary"
        / "0"
        / "task_1_0001_m_000000"
        / "part-leftover.parquet"
    )
    orphan_file.parent.mkdir(parents=True)
    orphan_file.write_bytes(committed_file.read_bytes())
    warehouse.append(UNPARTITIONED_TABLE, spark.range(1, 2))
    assert values(warehouse.read(UNPARTITIONED_TABLE), "id") == [0, 1]


def test_append_rejects_missing_columns(spark, warehouse):
    with pytest.raises(MissingColumnsError, match="by_day lacks required columns: day"):
        warehouse.append(PARTITIONED_TABLE, spark.range(1))


def test_scratch_data_is_stored_in_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in Warehouse.fresh(spark).location


def test_temporary_folder_cleanup_preserves_other_data(spark):
    materialized_df = materialize(spark.range(2))
    with temporary_folder(spark) as temp_dir:
        materialize(spark.range(1), temp_dir)
        assert Folder(spark, temp_dir).matches("*")
    assert not Folder(spark, temp_dir).matches("*")
    assert materialized_df.count() == 2


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
