"""Tests that approximate aggregates stay within their documented error bounds."""

import bisect
from collections import Counter

import numpy as np
import pytest

from tests.building import line, order, write_tables
from tests.comparing import rows_of, run_sql_with_shared_tables
from tillhouse.reports import estimates


@pytest.fixture(scope="module")
def wide_dir(tmp_path_factory) -> str:
    """Write tables whose item and amount cardinalities far exceed the capacity of every sketch."""
    rng = np.random.default_rng(5)
    amounts = rng.lognormal(2, 1, 60_000).round(2)
    days = ["2024-01-30", "2024-01-31", "2024-02-01"]
    orders = [
        order(n, days[n % 3], total_amount=amount) for n, amount in enumerate(amounts)
    ]
    items = np.where(
        rng.random(200_000) < 0.5, rng.zipf(1.2, 200_000), np.arange(200_000) + 10**6
    )
    lines = [
        line(n, n % len(orders), menu_item_id=int(item)) for n, item in enumerate(items)
    ]
    folder = tmp_path_factory.mktemp("wide")
    for part in range(4):
        write_tables(
            folder, sales_orders=orders[part::4], sales_orders_items=lines[part::4]
        )
    return str(folder)


@pytest.fixture(params=["awkward_dir", "sample_dir", "wide_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir):
    groups = run_sql_with_shared_tables(
        """SELECT establishment_type, day_period, list(total_amount ORDER BY total_amount)
           FROM history_orders LEFT JOIN cafe_rows c ON c.id = establishment_id
           WHERE total_amount > 0 GROUP BY ALL""",
        data_dir,
    )
    amounts = {(cafe_type, period): values for cafe_type, period, values in groups}
    actual = rows_of(estimates.approx_order_value_quantiles(spark, data_dir))
    assert {row[:3] for row in actual} == {
        (*group, len(values)) for group, values in amounts.items()
    }
    for cafe_type, period, count, *quantiles in actual:
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect.bisect_left(amounts[cafe_type, period], value) + 1
            max_rank = bisect.bisect_right(amounts[cafe_type, period], value)
            tolerance = 0.001 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def test_approx_distinct_items_are_within_five_percent(spark, data_dir):
    sold_items = run_sql_with_shared_tables(
        """SELECT unnest(['day', 'month', 'all']), unnest([order_date::VARCHAR, order_month, 'all']),
               menu_item_id
           FROM sales_orders_items JOIN history_orders o ON o.id = order_id
           WHERE quantity > 0 AND menu_item_id IS NOT NULL AND order_date IS NOT NULL""",
        data_dir,
    )
    exact_counts = Counter((grain, period) for grain, period, _ in set(sold_items))
    actual = {
        row[:2]: row[2]
        for row in rows_of(estimates.approx_distinct_items_sold(spark, data_dir))
    }
    assert actual == pytest.approx(dict(exact_counts), rel=0.05, abs=2)


def test_approx_best_sellers_finds_all_heavy_hitters_within_error_bound(
    spark, data_dir
):
    items = run_sql_with_shared_tables(
        "SELECT menu_item_id FROM sales_orders_items WHERE menu_item_id NOTNULL",
        data_dir,
    )
    exact_counts = Counter(item for (item,) in items)
    total = len(items)
    actual = rows_of(estimates.approx_best_sellers(spark, data_dir))
    assert {item for item, n in exact_counts.items() if n >= total * 0.001} <= {
        item for item, _, _ in actual
    }
    for item, estimate, total_lines in actual:
        assert exact_counts[item] >= total * 0.0005
        assert abs(estimate - exact_counts[item]) <= total * 0.00025
        assert total_lines == total
