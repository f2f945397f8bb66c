"""Verify that sketch-based reports stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from ordermill.reports import queries
from ordermill.reports.estimates import QUANTILES
from ordermill.schema import LINES, ORDERS
from tests.support import read_records, collect_dicts, collect_tuples


@pytest.fixture(params=["sf0.1", "awkward"])
def data_dir(request, data_root, awkward_dir):
    """Use the largest dataset alongside the edge-case one, since sketches are exact on small inputs."""
    return awkward_dir if request.param == "awkward" else str(data_root / request.param)


def read_joined_order_lines(data_dir):
    orders = {order["order_id"]: order for order in read_records(data_dir, ORDERS)}
    return [line | orders[line["order_id"]] for line in read_records(data_dir, LINES)]


def assert_counts_close(estimates, exact):
    assert estimates.keys() == exact.keys()
    assert all(
        abs(estimates[key] - count) <= max(1, 0.04 * count)
        for key, count in exact.items()
    )
    assert all(estimates[key] == 0 for key, count in exact.items() if count == 0)


def test_buyers_per_product(spark, data_dir):
    buyers, units = defaultdict(set), Counter()
    for line in read_joined_order_lines(data_dir):
        for period in (str(line["order_date"].year), "all"):
            buyers[line["product_id"], period].add(line["customer_id"])
            units[line["product_id"], period] += line["quantity"]
    rows = collect_tuples(queries.approx_buyers_per_product(spark, data_dir))
    assert {row[:2]: row[2] for row in rows} == units
    assert_counts_close(
        {row[:2]: row[3] for row in rows},
        {key: len(ids) for key, ids in buyers.items()},
    )


def test_active_customers(spark, data_dir):
    customers_by_day = defaultdict(list)
    for order in read_records(data_dir, ORDERS):
        customers_by_day[order["order_date"].date()].append(order["customer_id"])
    days = [
        min(customers_by_day) + timedelta(days=n)
        for n in range((max(customers_by_day) - min(customers_by_day)).days + 1)
    ]
    rows = collect_dicts(queries.approx_active_customers(spark, data_dir))
    assert {row["day"]: row["order_count"] for row in rows} == {
        day: len(customers_by_day[day]) for day in days
    }
    for window_days in (30, 365):
        windows = {
            day: days[max(0, n - window_days + 1) : n + 1] for n, day in enumerate(days)
        }
        exact = {
            day: len(set().union(*map(customers_by_day.get, window)))
            for day, window in windows.items()
        }
        assert_counts_close(
            {row["day"]: row[f"active_{window_days}"] for row in rows}, exact
        )


def test_order_value_quantiles(spark, data_dir):
    totals = defaultdict(Counter)
    for line in read_joined_order_lines(data_dir):
        totals[f"{line['order_date']:%Y-%m}"][line["order_id"]] += (
            line["quantity"] * line["unit_price"]
        )
    rows = collect_dicts(queries.approx_order_value_quantiles(spark, data_dir))
    assert len(rows) == len(totals)
    for row in rows:
        values = sorted(totals[f"{row['month']:%Y-%m}"].values())
        assert (row["order_count"], row["max_total"]) == (len(values), values[-1])
        for name, quantile in QUANTILES.items():
            assert row[name] in values
            assert (
                bisect_left(values, row[name])
                <= quantile * len(values)
                <= bisect_right(values, row[name]) + 1
            )


def test_frequent_texts(spark, data_dir):
    counts = Counter(
        (line["custom_text"] or "").strip(" ").lower()
        for line in read_records(data_dir, LINES)
    )
    del counts[""]
    estimates = dict(collect_tuples(queries.approx_frequent_texts(spark, data_dir)))
    total_count = counts.total()
    assert (
        estimates.keys()
        >= {text for text, count in counts.items() if count >= 0.005 * total_count}
        != set()
    )
    for text, estimate in estimates.items():
        assert counts[text] >= 0.004 * total_count
        assert abs(estimate - counts[text]) <= 0.001 * total_count
