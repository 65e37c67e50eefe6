"""Tests for atomic publishing of tables and watermarks, partition overwrites and maintenance."""

import shutil
from pathlib import Path

import pytest

from cardwarden.schema import BANK_TABLES, BLACKLIST, CLIENTS, TRANSACTIONS
from cardwarden.session import map_concurrently
from cardwarden.storage.maintenance import compact, find_unreferenced_paths
from cardwarden.storage.scratch import (
    materialize,
    releasing_scratch,
    materialize_and_clean_up,
)
from cardwarden.storage.warehouse import INITIAL_WATERMARK, Warehouse, WarehouseError
from tests.support import (
    at,
    client,
    create_dataset,
    create_df,
    march,
    collect_sorted_rows,
    transaction,
    collect_column,
)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse.create(spark, str(tmp_path / "warehouse"))


def append(warehouse, *transactions):
    draft = warehouse.draft()
    draft.append(TRANSACTIONS, create_df(warehouse.spark, TRANSACTIONS, transactions))
    draft.publish()


def read_stored_ids(version, days=None):
    return collect_column(version.read(TRANSACTIONS, days), "trans_id")


def test_new_warehouse_has_empty_typed_tables_and_initial_watermarks(warehouse):
    for table in BANK_TABLES:
        assert warehouse.read(table).dtypes == [
            (field.name, field.type) for field in table.fields
        ]
        assert warehouse.read(table).isEmpty()
        assert warehouse.current().mark(table) == INITIAL_WATERMARK


def test_creating_existing_or_reading_missing_warehouse_raises(
    spark, warehouse, tmp_path
):
    with pytest.raises(WarehouseError):
        Warehouse.create(spark, warehouse.root)
    with pytest.raises(WarehouseError):
        Warehouse(spark, str(tmp_path / "nowhere")).current()


def test_publishes_tables_and_watermarks_atomically(spark, warehouse):
    draft = warehouse.draft()
    watermark = at("03-02 10:00:00.000001")
    draft.replace(CLIENTS, create_df(spark, CLIENTS, [client()]))
    draft.append(
        TRANSACTIONS, create_df(spark, TRANSACTIONS, [transaction("1", "03-02")])
    )
    draft.move_mark(CLIENTS, watermark)
    before = warehouse.current()
    draft.publish()
    after = warehouse.current()

    assert (collect_sorted_rows(before.read(CLIENTS)), read_stored_ids(before)) == (
        [],
        [],
    )
    assert before.mark(CLIENTS) == INITIAL_WATERMARK
    assert (collect_sorted_rows(after.read(CLIENTS)), read_stored_ids(after)) == (
        [client()],
        ["1"],
    )
    assert after.mark(CLIENTS) == watermark


def test_sql_views_are_pinned_to_one_version(spark, warehouse):
    session = spark.newSession()
    append(warehouse, transaction("1", "03-02"))
    Warehouse(session, warehouse.root).current().create_views()
    append(warehouse, transaction("2", "03-02"))
    assert collect_sorted_rows(
        session.sql("SELECT trans_id FROM fact_transactions")
    ) == [("1",)]
    assert session.table("rep_fraud").isEmpty()
    watermarks = sorted((table.name, INITIAL_WATERMARK) for table in BANK_TABLES)
    assert collect_sorted_rows(session.table("load_marks")) == watermarks


def test_current_resolves_latest_of_many_versions(warehouse):
    for position in range(1, 31):
        draft = warehouse.draft()
        draft.record_position("job", position)
        draft.publish()
    assert (warehouse.current().number, warehouse.current().position("job")) == (31, 30)
    assert warehouse.version(11).position("job") == 10


def test_watermark_never_moves_backwards(warehouse):
    draft = warehouse.draft()
    draft.move_mark(CLIENTS, at("03-03"))
    draft.move_mark(CLIENTS, at("03-02"))
    assert draft.mark(CLIENTS) == at("03-03")


def test_rejects_second_of_two_concurrent_writers(warehouse):
    stale_draft = warehouse.draft()
    append(warehouse, transaction("1", "03-02"))
    with pytest.raises(WarehouseError):
        stale_draft.publish()
    assert read_stored_ids(warehouse) == ["1"]


def test_reading_selected_days_prunes_other_partitions(warehouse):
    append(
        warehouse, transaction("1", "03-02 23:59:59.999999"), transaction("2", "03-03")
    )
    assert read_stored_ids(warehouse, [march(2)]) == ["1"]
    files = warehouse.read(TRANSACTIONS, [march(2)]).inputFiles()
    assert {Path(path).parent.name for path in files} == {"trans_day=2021-03-02"}


def test_replace_days_supersedes_external_rows_without_modifying_source_file(
    spark, tmp_path
):
    external_rows = [
        transaction("1", "03-01"),
        transaction("2", "03-02"),
        transaction("3", "03-03"),
    ]
    dataset = create_dataset(spark, tmp_path, {TRANSACTIONS: external_rows})
    warehouse = dataset.new_warehouse()
    append(warehouse, transaction("4", "03-02"), transaction("5", "03-03"))

    draft = warehouse.draft()
    replacement_df = create_df(spark, TRANSACTIONS, [transaction("6", "03-01")])
    draft.replace_days(TRANSACTIONS, replacement_df, [march(1), march(2)])
    draft.publish()
    assert read_stored_ids(warehouse) == ["3", "5", "6"]
    assert collect_sorted_rows(dataset.read(TRANSACTIONS)) == external_rows


def test_compaction_rewrites_only_partitions_fragmented_by_late_rows(warehouse):
    append(warehouse, transaction("1", "03-01"), transaction("2", "03-02"))
    append(warehouse, transaction("late", "03-02"), transaction("3", "03-03"))
    untouched_files = warehouse.read(TRANSACTIONS, [march(1), march(3)]).inputFiles()

    assert compact(warehouse, TRANSACTIONS) == 1
    assert read_stored_ids(warehouse) == ["1", "2", "3", "late"]
    assert set(untouched_files) < set(warehouse.read(TRANSACTIONS).inputFiles())
    assert compact(warehouse, TRANSACTIONS) == 0


def test_compaction_merges_appends_to_unpartitioned_table(spark, warehouse):
    entries = [("P-1", march(1)), ("P-2", march(2))]
    draft = warehouse.draft()
    for entry in entries:
        draft.append(BLACKLIST, create_df(spark, BLACKLIST, [entry]))
    draft.publish()
    assert [compact(warehouse, BLACKLIST) for _ in range(2)] == [1, 0]
    assert collect_sorted_rows(warehouse.read(BLACKLIST)) == entries


def test_retained_versions_stay_readable_after_deleting_unreferenced_paths(
    spark, warehouse
):
    abandoned_draft = warehouse.draft()
    abandoned_draft.replace(CLIENTS, create_df(spark, CLIENTS, [client("abandoned")]))
    append(warehouse, transaction("1", "03-01"), transaction("2", "03-02"))
    append(warehouse, transaction("late", "03-02"))
    compact(warehouse, TRANSACTIONS)
    active_draft = warehouse.draft()
    active_draft.replace(CLIENTS, create_df(spark, CLIENTS, [client("running")]))

    def find_unreferenced_manifests_and_dirs(keep_versions):
        paths = [
            Path(path) for path in find_unreferenced_paths(warehouse, keep_versions)
        ]
        return list(filter(Path.is_file, paths)), list(filter(Path.is_dir, paths))

    assert list(map(len, find_unreferenced_manifests_and_dirs(keep_versions=2))) == [
        2,
        1,
    ]
    manifests, data_dirs = find_unreferenced_manifests_and_dirs(keep_versions=1)
    assert (len(manifests), len(data_dirs)) == (3, 3)
    for manifest, data_dir in zip(manifests, data_dirs):
        manifest.unlink()
        shutil.rmtree(data_dir)
    assert find_unreferenced_paths(warehouse) == []
    active_draft.publish()
    assert read_stored_ids(warehouse) == ["1", "2", "late"]
    assert collect_sorted_rows(warehouse.read(CLIENTS)) == [client("running")]


def test_materialize_writes_to_session_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert collect_column(materialized_df, "id") == [0, 1, 2]
    assert all(
        checkpoint_dir.removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_scratch_cleanup_deletes_only_results_materialized_in_scope(spark):
    def exists_on_disk(df) -> bool:
        return Path(df.inputFiles()[0].removeprefix("file:")).exists()

    def compute():
        intermediate_dfs.extend(
            map_concurrently(spark, materialize, [outer_df, outer_df])
        )
        return intermediate_dfs[0]

    outer_df = materialize(spark.range(3))
    intermediate_dfs = []
    with releasing_scratch(spark):
        result_df = materialize_and_clean_up(spark, compute)
        assert collect_column(result_df, "id") == [0, 1, 2] and not any(
            map(exists_on_disk, intermediate_dfs)
        )
    assert exists_on_disk(outer_df) and not exists_on_disk(result_df)
