"""Test reports and audits against hand-computed results, covering ties and boundary cases."""

import pytest

from tests.building import at, line, order, write_tables
from tillhouse.catalog import find_jobs

JOBS = find_jobs()

ORDERS = [
    # Order 1 falls on 1 February in UTC, exactly two minutes before order 2.
    order(1, "2024-01-31 23:00-10:00", total_amount=10.0, payment_method=" CASH"),
    order(2, "2024-02-01 09:02", total_amount=10.0),
    order(2, "2024-02-01 09:02", total_amount=10.0),
    # Exactly one hour after order 1.
    order(3, "2024-02-01 10:00", total_amount=None, payment_method="card"),
    order(4, "2024-03-01", total_amount=-1.005),
    order(5, "30/02/2024", total_amount=4.0, establishment_id=2),
]
ORDER_ITEMS = [
    line(1, 1, quantity=2, unit_price=5.0),
    line(1, 1, quantity=2, unit_price=5.0),
    line(2, 2, menu_item_id=2, quantity=2, unit_price=4.995),
    line(3, 3, menu_item_id=3, unit_price=None),
    line(4, 4, quantity=-1, unit_price=1.005),
    line(5, 99, menu_item_id=3, unit_price=1.0),
]
MENU = [
    {"id": n, "establishment_id": 1, "name": f"item {n}", "cost": cost}
    for n, cost in ((1, "2"), (2, "n/a"))
]
MENU_EXPORTS = [
    # The first snapshot has the same timestamp as order 1.
    {"id": 1, "exported_at": at("2024-02-01 09:00"), "price": "5.004", "cost": "1.5"},
    {"id": 1, "exported_at": at("2024-02-15"), "price": "6", "cost": "0.255"},
    {"id": 1, "exported_at": at("2024-03-02"), "price": "9", "cost": "9"},
    {"id": 2, "exported_at": at("2024-01-01"), "price": "4", "cost": "1"},
    {"id": 2, "exported_at": at("2024-01-15"), "price": "4,5", "cost": "1,5"},
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    tables = {
        "sales_orders": ORDERS,
        "sales_orders_items": ORDER_ITEMS,
        "menu_items": MENU,
        "menu_exports": MENU_EXPORTS,
    }
    return write_tables(tmp_path_factory.mktemp("by-hand"), **tables)


def test_rolling_totals_drop_days_at_window_boundary(spark, data_dir):
    daily_df = JOBS["rolling_cafe_revenue"](spark, data_dir).orderBy("order_date")
    totals = [
        tuple(row)
        for row in daily_df.select(
            "revenue_7d", "revenue_28d", "month_to_date"
        ).collect()
    ]
    assert [totals[n] for n in (6, 7, 27, 28, 29)] == [
        (20, 20, 20),
        (0, 20, 20),
        (0, 20, 20),
        (0, 0, 20),
        (-1.01,) * 3,
    ]
