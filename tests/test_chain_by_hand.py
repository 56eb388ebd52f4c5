"""Test cross-café reports and feed audits on synthetic rows with hand-computed results."""

import json
from datetime import date
from math import sqrt

import pytest

from tests.building import at, line, order, response, write_tables
from tests.comparing import rows_of
from tillhouse.catalog import find_jobs
from tillhouse.sources.landed import ITEMS_FILE, ORDER_FILE

JOBS = find_jobs()

STAND = "Coffee Stand / To Go"
STANDARD = "Standard Cafe"

# Café 1 is just below the seat threshold for a standard café, and café 2 just below that for a large one.
CAFES = [
    {"id": 1, "location": " North ", "seats": "9-10", "has_wifi": "maybe"},
    {"id": 2, "location": None, "seats": "40", "has_wifi": " YES "},
    {"id": 3, "location": "North", "seats": " 20"},
]


def item(
    item_id: int,
    cafe_id: int | None,
    name: str,
    price: str,
    cost: str | None,
    **overrides,
) -> dict:
    defaults = {"category": "coffee", "is_available": "yes"}
    return {
        "id": item_id,
        "establishment_id": cafe_id,
        "name": name,
        "price": price,
        "cost": cost,
        **defaults,
        **overrides,
    }


MENU = [
    item(1, 1, "Latte", "10", "5", is_vegan="y"),
    item(2, 1, " latte ", "20", "5", is_vegan="no", is_gluten_free="t"),
    item(3, 2, "LATTE", "10.0", None),
    item(4, 3, "Latte", "9", "6,5", is_available="0"),
    item(5, 7, "Latte", "20.5", "0"),
]
ORDERS = [
    order(1, "2023-04-03 11:59", total_amount=8.0),
    order(2, "2024-04-01 00:00", total_amount=10.0),
    order(2, "2024-04-01 00:00", total_amount=10.0),
    # In UTC, the last minute of March.
    order(5, "2024-04-01 00:59+01:00", total_amount=None),
    order(6, "2024-04-01 12:00", establishment_id=2, total_amount=20.0),
    order(9, "2024-02-30", establishment_id=None, total_amount=1.0),
]
ORDER_ITEMS = [
    line(1, 2, quantity=3, unit_price=10.0),
    line(1, 2, quantity=3, unit_price=10.0),
    line(2, 5, menu_item_id=2, unit_price=20.0),
    line(3, 6, menu_item_id=2, quantity=-1, unit_price=10.0),
    line(4, 6, menu_item_id=3, quantity=2),
    line(5, 4, menu_item_id=8),
    line(6, 4, menu_item_id=8),
    line(7, None, menu_item_id=None),
]
RESPONSES = [
    # Arrival latency is exactly one hour for the first sale and one second more for the second.
    response(
        1,
        {
            "order": {"id": 20, "created_at": "2024-07-01 09:00"},
            "items": [{"id": 1}, {"id": 2}],
        },
    ),
    response(
        2,
        {"order": {"id": 21, "created_at": "2024-07-01 09:00"}},
        "2024-07-01 10:00:01",
        399,
    ),
    response(3, {"order": {"id": 22}}, "2024-07-01 11:00", 400),
    response(4, None, "2024-07-01 11:00", None),
    response(5, "", "2024-07-01 12:00", 503),
    response(6, {"order": {"id": 20, "created_at": None}}, "2024-07-01 12:00"),
    # Two consecutive failures are below the outage threshold.
    response(7, "", "2024-07-01 13:00", 500),
    response(8, "", "2024-07-01 14:00", 500),
]


def landed(
    file_id: int,
    run_id: int,
    file_name: str,
    content,
    landed_at: str = "2024-07-01 10:00",
) -> dict:
    text = content if isinstance(content, str) else json.dumps(content)
    return {
        "file_id": file_id,
        "run_id": run_id,
        "file_name": file_name,
        "content": text,
        "landed_at": at(landed_at),
    }


LANDED_FILES = [
    landed(
        1,
        1,
        ORDER_FILE,
        {"id": 30, "establishment_id": 2, "total_amount": 4.5},
        "2024-07-01 11:00",
    ),
    landed(2, 1, ITEMS_FILE, [{"order_id": 30}]),
    landed(3, 2, ORDER_FILE, {"id": 30, "establishment_id": 1, "total_amount": 7}),
    landed(4, 3, ORDER_FILE, {"id": 30, "establishment_id": 3, "total_amount": "9"}),
    landed(5, 3, ITEMS_FILE, [{"order_id": 30}, {"order_id": 31}]),
    landed(6, 4, ORDER_FILE, '{"id": 30'),
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    tables = {
        "cafes": CAFES,
        "menu_items": MENU,
        "sales_orders": ORDERS,
        "sales_orders_items": ORDER_ITEMS,
        "api_responses": RESPONSES,
        "landed_files": LANDED_FILES,
    }
    return write_tables(tmp_path_factory.mktemp("chain"), **tables)


def test_cube_distinguishes_null_district_from_grand_total(spark, data_dir):
    cube_df = JOBS["district_type_sales_cube"](spark, data_dir).filter(
        "total_level in (3, 7)"
    )
    assert rows_of(
        cube_df, "total_level", "location", "orders", "cafes", "revenue"
    ) == [
        (3, None, 1, 1, 20.0),
        (3, "North", 3, 1, 18.0),
        (7, None, 4, 2, 38.0),
    ]


def test_anomaly_detection_requires_14_day_baseline_with_nonzero_variance(
    spark, tables
):
    revenues_by_cafe = {
        1: [9, 11] * 7 + [14],
        2: [9, 11] * 6 + [9, 100],
        3: [10] * 14 + [100],
        4: [9, 11] * 7 + [13],
    }
    orders = [
        order(
            100 * cafe_id + day,
            f"2024-01-{day:02}",
            establishment_id=cafe_id,
            total_amount=float(revenue),
        )
        for cafe_id, daily_revenues in revenues_by_cafe.items()
        for day, revenue in enumerate(daily_revenues, 1)
    ]
    anomalies_df = JOBS["daily_revenue_anomalies"](spark, tables(sales_orders=orders))
    assert rows_of(
        anomalies_df, "establishment_id", "order_date", "baseline_mean", "z_score"
    ) == [(1, date(2024, 1, 15), pytest.approx(10), pytest.approx(4 / sqrt(14 / 13)))]
