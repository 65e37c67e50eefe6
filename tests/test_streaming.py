"""Tests that streaming results are independent of batch boundaries, row order, restarts and replays."""

import random
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cardwarden.loading.quarantine import QUARANTINE
from cardwarden.plans import streams_sql
from cardwarden.plans.dataset import (
    FILE_WATERMARK,
    SHEET_ROWS,
    SOURCE_WATERMARK,
    TRANSACTION_LINES,
    Dataset,
)
from cardwarden.schema import CLIENTS, SOURCE_CLIENTS, TRANSACTIONS
from cardwarden.streaming import alerts, loads
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    at,
    client,
    create_dataset,
    create_df,
    line,
    collect_sorted_rows,
    run_sql,
    read_stored_rows,
    transaction,
    make_transaction_file_rows,
    collect_column,
)

# Maps each reference SQL name to (source table, job factory, result reader).
STREAMS = {
    "STREAM_INSERT_TRANSACTIONS": (
        TRANSACTION_LINES,
        lambda _: loads.insert_transactions(FILE_WATERMARK),
        loads.streamed_transactions,
    ),
    "STREAM_CLIENT_CHANGES": (
        SOURCE_CLIENTS,
        lambda _: loads.merge_client_changes(SOURCE_WATERMARK),
        lambda version: version.read(CLIENTS),
    ),
    "STREAM_TERMINAL_SNAPSHOTS": (
        SHEET_ROWS,
        lambda _: loads.track_terminals(FILE_WATERMARK),
        lambda version: version.read(loads.LATEST_TERMINALS).drop(
            "file_path", "row_no"
        ),
    ),
    "STREAM_DOCUMENT_ALERTS": (
        TRANSACTION_LINES,
        lambda warehouse: alerts.raise_document_alerts(warehouse, FILE_WATERMARK),
        lambda version: version.read(alerts.DOCUMENT_ALERTS),
    ),
    "STREAM_MULTI_CITY_ALERTS": (
        TRANSACTIONS,
        alerts.raise_multi_city_alerts,
        lambda version: version.read(alerts.MULTI_CITY_ALERTS),
    ),
    "STREAM_BLACKLIST_HITS": (
        SHEET_ROWS,
        lambda warehouse: alerts.list_cards_to_block(warehouse, FILE_WATERMARK),
        lambda version: version.read(alerts.CARDS_TO_BLOCK),
    ),
    "STREAM_HOURLY_CITY_ACTIVITY": (
        TRANSACTIONS,
        alerts.total_city_hours,
        lambda version: version.read(alerts.CITY_HOURS),
    ),
}


@pytest.mark.parametrize("result_sql", STREAMS, ids=str.lower)
def test_out_of_order_batches_match_sql_after_restart_and_replay(
    spark, broken_tables, tmp_path, result_sql
):
    table, make_job, read_result = STREAMS[result_sql]
    rows = read_stored_rows(broken_tables, table)
    random.Random(7).shuffle(rows)
    warehouse = Dataset(spark, str(broken_tables)).new_warehouse()

    def write_and_process_batches(**batches):
        for name, batch in batches.items():
            pq.write_table(
                create_arrow_table(table, batch), tmp_path / f"{name}.parquet"
            )
        reader = spark.readStream.schema(table.ddl).option("maxFilesPerTrigger", 1)
        make_job(warehouse).catch_up(reader.parquet(str(tmp_path)), warehouse)

    write_and_process_batches(first=rows[0::3])
    # Simulate a crash after the batch is published but before Spark commits it to the checkpoint.
    commit_files = list(
        Path(warehouse.root.removeprefix("file:")).glob("checkpoints/*/commits/*")
    )
    assert commit_files
    for commit_file in commit_files:
        commit_file.unlink()
    write_and_process_batches(second=rows[1::3], third=rows[2::3])

    assert warehouse.current().position(f"stream {make_job(warehouse).name}") == 3
    _, expected = run_sql(broken_tables, getattr(streams_sql, result_sql))
    assert_same_rows(collect_sorted_rows(read_result(warehouse.current())), expected)


def test_late_arriving_earlier_file_replaces_streamed_row_with_same_id(spark, tmp_path):
    existing_row = transaction("stored", "03-03")
    warehouse = create_dataset(
        spark, tmp_path, {TRANSACTIONS: [existing_row]}
    ).new_warehouse()
    batches = [
        make_transaction_file_rows(
            3, line("1", "03-03", amount="3"), line("2", "03-03"), "torn"
        ),
        make_transaction_file_rows(
            2, line("1", "03-02", amount="2"), line("stored", "03-02")
        ),
        make_transaction_file_rows(4, line("1", "03-04", amount="4")),
    ]
    job = loads.insert_transactions(FILE_WATERMARK)
    for batch_id, lines in enumerate(batches):
        job.take(create_df(spark, TRANSACTION_LINES, lines), batch_id, warehouse)

    expected = [
        transaction("1", "03-02", amount="2"),
        transaction("2", "03-03"),
        existing_row,
    ]
    assert collect_sorted_rows(warehouse.read(TRANSACTIONS)) == expected
    assert collect_column(warehouse.read(QUARANTINE), "raw_text") == ["torn"]


def test_older_change_does_not_overwrite_newer_change(spark, tmp_path):
    warehouse = create_dataset(spark, tmp_path, {CLIENTS: [client()]}).new_warehouse()
    older, newer, newest = (
        client(phone=f"+0-{n}", updated=at(f"03-0{n}")) for n in (2, 3, 4)
    )
    malformed = client(phone="1" * 17, updated=at("03-05"))
    job = loads.merge_client_changes(SOURCE_WATERMARK)
    for batch_id, rows in enumerate([[newest, older], [newer, malformed]]):
        job.take(create_df(spark, SOURCE_CLIENTS, rows), batch_id, warehouse)

    assert collect_sorted_rows(warehouse.read(CLIENTS)) == [newest]
    quarantined = collect_sorted_rows(warehouse.read(QUARANTINE), "key_value", "faults")
    assert quarantined == [("c1", "max_length:phone")]


@pytest.mark.parametrize(
    "cut", [[[0, 1, 2, 3]], [[0, 3], [1, 2]], [[1, 2], [0, 3]]], ids=str
)
def test_reverted_change_leaves_row_unchanged_regardless_of_batching(
    spark, tmp_path, cut
):
    changes = [
        client(phone="+0-changed", updated=at("03-02")),
        client(updated=at("03-03")),
        client("new", phone="+0-1", updated=at("03-02")),
        client("new", phone="+0-2", updated=at("03-02")),
    ]
    warehouse = create_dataset(spark, tmp_path, {CLIENTS: [client()]}).new_warehouse()
    job = loads.merge_client_changes(SOURCE_WATERMARK)
    for batch_id, indices in enumerate(cut):
        job.take(
            create_df(spark, SOURCE_CLIENTS, [changes[i] for i in indices]),
            batch_id,
            warehouse,
        )
    assert collect_sorted_rows(warehouse.read(CLIENTS)) == [client(), changes[2]]


def test_missing_checkpoint_fails_instead_of_skipping_rows(spark, tmp_path):
    data = create_dataset(
        spark, tmp_path, {SOURCE_CLIENTS: [client(updated=at("03-02"))]}
    )
    warehouse = data.new_warehouse()
    job = loads.merge_client_changes(SOURCE_WATERMARK)
    job.catch_up(data.stream(SOURCE_CLIENTS), warehouse)
    shutil.rmtree(Path(warehouse.root.removeprefix("file:")) / "checkpoints")
    with pytest.raises(StreamingQueryException, match="isn't the one that wrote"):
        job.catch_up(data.stream(SOURCE_CLIENTS), warehouse)
