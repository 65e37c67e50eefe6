"""Tests that approximate results stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from pathlib import Path
from urllib.parse import urlparse

import pytest

from cardwarden.analytics.estimates import REVIEW_QUANTILES
from cardwarden.loading.bank_feeds import TRANSACTION_FIELDS
from cardwarden.operators.frequent import find_frequent_values
from cardwarden.plans import analytics, feeds
from cardwarden.plans.dataset import Dataset
from cardwarden.plans.shared_sql import LINE_CTES, LOCATED_CTES
from cardwarden.quality.screening import (
    key_summary_table,
    screen_keys,
    refresh_key_summary,
)
from cardwarden.schema import TRANSACTIONS
from tests.support import (
    create_df,
    collect_sorted_rows,
    run_sql,
    transaction,
    write_tables,
)


@pytest.fixture(scope="module", params=["sample", "broken", "empty"])
def folder(request, tmp_path_factory) -> Path:
    if request.param == "sample":
        return request.getfixturevalue("sample_tables") / "sf0.1"
    if request.param == "broken":
        return request.getfixturevalue("broken_tables")
    return write_tables(tmp_path_factory.mktemp("empty"), {})


def pair_with_sql_results(
    result_df, folder: Path, sql: str, num_exact_columns: int
) -> list[tuple[tuple, tuple]]:
    """Assert that the leading columns match the SQL result and return the rest as (actual, expected) pairs."""
    actual = collect_sorted_rows(result_df)
    expected = sorted(run_sql(folder, sql)[1])
    assert [row[:num_exact_columns] for row in actual] == [
        row[:num_exact_columns] for row in expected
    ]
    return [
        (left[num_exact_columns:], right[num_exact_columns:])
        for left, right in zip(actual, expected)
    ]


def assert_counts_are_close(pairs) -> None:
    errors = [
        (abs(estimate - exact), exact)
        for row in pairs
        for estimate, exact in zip(*row, strict=True)
    ]
    assert all(error <= max(0.15 * exact, 3) for error, exact in errors)
    assert sum(error > max(0.05 * exact, 2) for error, exact in errors) <= 0.05 * len(
        pairs
    )


def test_active_clients(spark, folder):
    sql = f"""
    WITH {LOCATED_CTES}, visits AS MATERIALIZED (SELECT DISTINCT city, trans_day, client_id FROM placed)
    SELECT city, trans_day, count(*), count(DISTINCT client_id),
           (SELECT count(DISTINCT client_id) FROM visits v
            WHERE v.city = p.city AND v.trans_day BETWEEN p.trans_day - 6 AND p.trans_day)
    FROM placed p GROUP BY city, trans_day
    """
    result_df = analytics.approx_active_clients(spark, str(folder))
    assert_counts_are_close(pair_with_sql_results(result_df, folder, sql, 3))


def test_feed_profile(spark, folder):
    sql = f"""
    WITH {LINE_CTES}
    SELECT file_date, name, count(*), count(*) FILTER (text = ''), max(length(text)),
           count(DISTINCT nullif(text, ''))
    FROM (SELECT file_date, unnest({list(TRANSACTION_FIELDS)}) AS name, unnest(f) AS text
          FROM waiting_lines WHERE f IS NOT NULL)
    GROUP BY ALL
    """
    assert_counts_are_close(
        pair_with_sql_results(
            feeds.approx_feed_profile(spark, str(folder)), folder, sql, 5
        )
    )


def test_amount_quantiles(spark, folder):
    sql = """
    SELECT terminal_city, oper_type, count(*), list(amt ORDER BY amt)
    FROM fact_transactions JOIN dim_terminals ON terminal_id = terminal GROUP BY ALL
    """
    result_df = analytics.approx_amount_quantiles(spark, str(folder))
    for estimates, (amounts,) in pair_with_sql_results(result_df, folder, sql, 3):
        for estimate, quantile in zip(
            estimates, REVIEW_QUANTILES.values(), strict=True
        ):
            lower_rank = bisect_left(amounts, estimate)
            upper_rank = bisect_right(amounts, estimate)
            assert lower_rank < upper_rank
            assert lower_rank <= (quantile + 0.002) * len(amounts) + 1
            assert upper_rank >= (quantile - 0.002) * len(amounts) - 1


def assert_frequent_items(
    actual: list[tuple], exact_counts: dict[tuple, int], num_rows: int
) -> None:
    estimates = {(column, value): count for column, value, count in actual}
    assert {
        key for key, count in exact_counts.items() if count >= 0.001 * num_rows
    } <= estimates.keys()
    for key, estimate in estimates.items():
        assert (
            abs(estimate - exact_counts[key]) <= 0.0005 * num_rows <= exact_counts[key]
        )


def test_busiest_keys(spark, folder):
    _, counts = run_sql(
        folder,
        """SELECT 'card_num', card_num, count(*) FROM fact_transactions GROUP BY card_num
           UNION ALL
           SELECT 'terminal', terminal, count(*) FROM fact_transactions GROUP BY terminal""",
    )
    actual = collect_sorted_rows(analytics.approx_busiest_keys(spark, str(folder)))
    assert_frequent_items(
        actual, {row[:2]: row[2] for row in counts}, sum(row[2] for row in counts) // 2
    )


def test_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    num_rows = 600_000
    value_expr = "IF(id % 3 = 0, 'often ' || int(sqrt(pmod(hash(id), 250000))), string(id)) AS value"
    df = spark.range(0, num_rows, 1, 5).selectExpr(value_expr)
    duplicate_counts = collect_sorted_rows(
        df.groupBy("value").count().where("count > 1")
    )
    actual = collect_sorted_rows(find_frequent_values(df, ["value"], share=0.001))
    assert len(actual) > 100
    assert_frequent_items(
        actual, {("value", value): count for value, count in duplicate_counts}, num_rows
    )


def test_id_screen_has_no_false_negatives_and_few_false_positives(spark, folder):
    sql = f"""
    WITH {LINE_CTES}
    SELECT trans_id, count(*), trans_id IN (SELECT trans_id FROM fact_transactions)
    FROM waiting_lines WHERE well_formed GROUP BY trans_id
    """
    pairs = pair_with_sql_results(
        feeds.approx_known_id_screen(spark, str(folder)), folder, sql, 2
    )
    assert all(might_exist is True for (might_exist,), (exists,) in pairs if exists)
    new_id_flags = [might_exist for (might_exist,), (exists,) in pairs if not exists]
    assert sum(new_id_flags) <= 0.01 * len(new_id_flags)


def test_key_summary_is_compact_reused_and_rejected_when_stale(spark, sample_tables):
    dataset = Dataset(spark, str(sample_tables / "sf0.01"))
    warehouse = dataset.new_warehouse()
    summary_table = key_summary_table(TRANSACTIONS)
    first_draft = warehouse.draft()
    refresh_key_summary(first_draft, TRANSACTIONS)
    first_draft.publish()
    files = [
        Path(urlparse(path).path)
        for path in first_draft.read(summary_table).inputFiles()
    ]
    assert (
        sum(file.stat().st_size for file in files)
        < 3 * dataset.read(TRANSACTIONS).count()
    )

    second_draft = warehouse.draft()
    refresh_key_summary(second_draft, TRANSACTIONS)
    assert second_draft.location(summary_table) == first_draft.location(summary_table)
    second_draft.append(
        TRANSACTIONS, create_df(spark, TRANSACTIONS, [transaction("new", "03-02")])
    )
    with pytest.raises(ValueError, match="older than the table"):
        screen_keys(second_draft, TRANSACTIONS, dataset.waiting_transactions())
