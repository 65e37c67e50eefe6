"""Tests for physical plan properties that can't be verified from query results alone."""

import re

import pytest

from cardwarden.fraud.report import report_rows
from cardwarden.fraud.rules import ACCOUNT
from cardwarden.plans import analytics, feeds, fraud
from cardwarden.plans.dataset import Dataset
from tests.support import get_formatted_plan, march, recording_plans


@pytest.fixture(scope="module")
def data(spark, messy_tables):
    return Dataset(spark, str(messy_tables))


def find_table_scans(plan: str, table_name: str) -> list[str]:
    scans = [node for node in plan.split("\n\n") if f"/{table_name}.parquet" in node]
    assert scans
    return scans


def test_daily_report_pushes_down_time_range_and_prunes_columns(data):
    plan = get_formatted_plan(report_rows(data.bank(), day=march(1)))
    for scan in find_table_scans(plan, "fact_transactions"):
        assert "GreaterThanOrEqual(trans_date,2021-02-28T23:00)" in scan
        assert "LessThan(trans_date,2021-03-02T00:00)" in scan
        assert (
            "struct<trans_date:timestamp_ntz,card_num:string,terminal:string>" in scan
        )


def test_document_rule_pushes_filter_down_to_dimension_scan(data):
    plan = get_formatted_plan(report_rows(data.bank(), [ACCOUNT], march(1)))
    assert all(
        "LessThan(valid_to,2021-03-01)" in scan
        for scan in find_table_scans(plan, "dim_accounts")
    )
    assert "dim_terminals" not in plan and "blacklist" not in plan


def test_file_name_filter_is_pushed_down_to_landed_lines_scan(data):
    plan = get_formatted_plan(data.transaction_feed().records(march(2), march(2)))
    assert "StringEndsWith(file_path,transactions_02032021.txt)" in plan


def test_filter_does_not_duplicate_line_parsing(data):
    plan = get_formatted_plan(
        data.waiting_transactions().where("faults = '' AND amt > 0")
    )
    assert (plan.count("split(raw_text"), plan.count("RLIKE(")) == (1, 2)
    assert "Exchange" not in plan


@pytest.mark.parametrize(
    "job",
    [
        fraud.fraud_daily_summary,
        fraud.fraud_amount_probing,
        fraud.trailing_hour_activity,
        fraud.multi_city_evidence,
        fraud.multi_city_window_sweep,
        fraud.city_hop_matrix,
    ],
)
def test_windows_are_not_partitioned_by_client_or_card_alone(data, job):
    with recording_plans(data.spark) as plans:
        result_df = job(data.spark, data.folder)
    plan = "".join(plans) + get_formatted_plan(result_df)
    windows = re.findall(r"windowspecdefinition\((.*?)specifiedwindowframe", plan)
    assert windows and all(
        re.search(r"\b_(slot|day)#\d+L?,", window) for window in windows
    )
    assert not re.search(r"hashpartitioning\((client_id|card_num)#\d+, \d+\)", plan)


@pytest.mark.parametrize(
    "job",
    [
        fraud.fraud_cases,
        fraud.top_fraud_terminals,
        feeds.terminal_city_as_of,
        feeds.check_blocked_deletes,
        analytics.turnover_rollup,
        analytics.approx_active_clients,
        analytics.forecast_city_volume,
    ],
)
def test_large_tables_avoid_broadcast_cross_join_single_partition_and_python_udfs(
    shuffling_spark, data, job
):
    plan = get_formatted_plan(job(shuffling_spark, data.folder))
    assert not re.search(
        "Broadcast|Cartesian|SinglePartition|Python|InArrow|InPandas", plan
    )
