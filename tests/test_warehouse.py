import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ridecast.sources.files import Folder
from ridecast.sources.warehouse import Table, TableSpec, Warehouse
from tests.rows import make_df, values
from tests.support import list_data_files, stopping_at

TOTALS_SPEC = TableSpec(
    "totals",
    {"part": "string", "key": "string", "amount": "bigint"},
    partition_by=("part",),
)
INITIAL_ROWS = [("a", "x", 1), ("a", "y", 2), ("b's: 1/2", "x", 3)]
MERGED_ROWS = [("a", "x", 11), ("a", "y", 2), ("b's: 1/2", "x", 3), ("c", "x", 5)]


def add_up(rows):
    return rows.groupBy("part", "key").agg(F.sum("amount").alias("amount"))


@pytest.fixture
def table(spark, warehouse) -> Table:
    totals = warehouse.table(TOTALS_SPEC)
    totals.overwrite(make_df(spark, TOTALS_SPEC.columns, INITIAL_ROWS))
    return totals


@pytest.fixture
def changes(spark):
    return make_df(spark, TOTALS_SPEC.columns, [("a", "x", 10), ("c", "x", 5)])


@pytest.mark.parametrize("session_mode", ["static", "dynamic"])
def test_overwrite_ignores_session_partition_overwrite_mode(
    spark, tmp_path, session_mode
):
    session = spark.newSession()
    session.conf.set("spark.sql.sources.partitionOverwriteMode", session_mode)
    totals = Warehouse(session, str(tmp_path / "a folder's name")).table(TOTALS_SPEC)
    totals.append(make_df(session, TOTALS_SPEC.columns, INITIAL_ROWS))

    totals.replace_partitions(make_df(session, TOTALS_SPEC.columns, [("a", "z", 9)]))
    assert values(totals.read()) == [("a", "z", 9), INITIAL_ROWS[2]]
    totals.overwrite(make_df(session, TOTALS_SPEC.columns, [("c", "z", 9)]))
    assert values(totals.read()) == [("c", "z", 9)]


def test_replace_partitions_clears_listed_partitions_without_new_rows(table, changes):
    table.replace_partitions(
        changes, even_if_empty=[("a",), ("b's: 1/2",), ("never stored",)]
    )
    assert values(table.read()) == values(changes)


def test_merge_rewrites_only_affected_partitions(warehouse, table, changes):
    files_before = list_data_files(warehouse.folder)
    table.merge(changes, add_up)
    assert values(table.read()) == MERGED_ROWS
    assert files_before & list_data_files(warehouse.folder) == {
        name for name in files_before if "part=b" in name
    }
    assert not list_data_files(warehouse.folder / "_journal")


def test_append_does_not_commit_orphaned_task_output(warehouse, table, changes):
    orphaned_task_dir = (
        warehouse.folder / TOTALS_SPEC.name / "_temporary/0/task_0_m_000000/part=a"
    )
    changes.drop("part").write.parquet(orphaned_task_dir.path)
    table.append(changes)
    assert values(table.read()) == sorted(INITIAL_ROWS + values(changes))


def test_delete_can_empty_partition_and_recovers_from_interruption(table):
    with stopping_at(Table, "_empty"):
        table.delete_where(col("key") == "x")
    assert values(table.read()) == [INITIAL_ROWS[1]]
    table.finish_interrupted()
    assert values(table.read()) == [INITIAL_ROWS[1]]


def test_merge_with_same_change_id_is_idempotent(table, changes):
    table.merge(changes, add_up, "batch-1")
    table.merge(changes, add_up, "batch-1")
    assert values(table.read()) == MERGED_ROWS


@pytest.mark.parametrize(
    "step",
    [(Folder, "touch"), (Table, "_publish"), (Folder, "move_to"), (Folder, "discard")],
    ids=[
        "before the journal counts",
        "before publishing",
        "before it is marked done",
        "before tidying up",
    ],
)
def test_interrupted_merge_can_be_retried(table, changes, step):
    with stopping_at(*step):
        table.merge(changes, add_up, "batch-1")
    table.merge(changes, add_up, "batch-1")
    assert values(table.read()) == MERGED_ROWS


def test_rows_lost_in_partial_overwrite_are_recovered_from_journal(
    spark, table, changes
):
    with stopping_at(Table, "_publish"):
        table.merge(changes, add_up)
    spark.sql(
        f"INSERT OVERWRITE {table.name} PARTITION (part = 'a') SELECT NULL, NULL WHERE false"
    )
    assert values(table.read()) == MERGED_ROWS

    table.finish_interrupted()
    assert values(table.read()) == MERGED_ROWS


def test_interrupted_merge_is_not_replayed_over_later_write(table, changes):
    with stopping_at(Table, "_publish"):
        table.merge(changes, add_up)
    table.overwrite(changes)

    table.finish_interrupted()
    assert values(table.read()) == values(changes)


def test_warehouse_can_be_reopened_without_catalog_entries(spark, warehouse, table):
    assert warehouse.reserve_numbers("ids", 10) == 0
    reopened = Warehouse(spark, warehouse.folder.path, f"{warehouse.database}_reopened")
    assert values(reopened.table(TOTALS_SPEC).read()) == INITIAL_ROWS
    assert reopened.reserve_numbers("ids", 1) == 10


def test_warehouse_rejects_database_with_different_location(spark, warehouse, tmp_path):
    Warehouse(spark, warehouse.folder.path, warehouse.database)
    with pytest.raises(ValueError, match="another folder"):
        Warehouse(spark, str(tmp_path / "elsewhere"), warehouse.database)


def test_recreated_table_is_empty(warehouse, table):
    assert warehouse.recreate(TOTALS_SPEC).read().isEmpty()
    assert not list_data_files(warehouse.folder)


def test_closing_temporary_warehouse_removes_database_and_folder(spark, changes):
    temp_warehouse = Warehouse.temporary(spark)
    temp_warehouse.table(TOTALS_SPEC).append(changes)
    temp_warehouse.close()
    assert (
        not spark.catalog.databaseExists(temp_warehouse.database)
        and not temp_warehouse.folder.exists()
    )


def test_only_folders_created_in_current_run_can_be_discarded(spark, tmp_path):
    with pytest.raises(PermissionError):
        Folder(spark, str(tmp_path)).discard()
    with pytest.raises(FileExistsError):
        Folder(spark, str(tmp_path.parent)).make_new(tmp_path.name)
