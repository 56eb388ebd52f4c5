"""Tests for unusual but valid sales and for malformed payloads crafted to look valid. All data is synthetic."""

import pytest

from tests.building import at, line, order, response
from tests.comparing import rows_of
from tillhouse.catalog import find_jobs

JOBS = find_jobs()
HUGE_AMOUNT = 1e25

DUPLICATE_KEYS_JSON = (
    '{"order":{"id":9,"id":1,"total_amount":5},"items":[{"id":1}],"note":1,"note":2}'
)
FORGED_END_MARKER_JSON = '{"order":{"id":3}},"tillhouse:end-of-document"]'


@pytest.fixture
def plain_session(spark):
    """Return a fresh session, like one a caller would supply, that has not parsed any JSON yet."""
    session = spark.newSession()
    assert session.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"
    return session


@pytest.mark.parametrize(
    "job, columns, expected",
    [
        (
            "extract_land_sales",
            ("outcome", "order_id", "item_count"),
            [("landed", 1, 1), ("malformed", None, 0)],
        ),
        ("load_orders_fact", ("file_id", "id"), [(1, 1)]),
        ("load_order_items_fact", ("file_id", "id"), [(2, 1), (2, 2)]),
        ("stream_orders_fact", ("id", "total_amount"), [(1, 5.0)]),
        ("stream_corrected_cafe_totals", ("orders", "revenue"), [(1, 5.0)]),
        ("payload_schema_drift", ("responses",), [(1,)] * 6),
    ],
)
def test_duplicate_json_keys_use_last_value(
    plain_session, tables, job, columns, expected
):
    files = [
        ("orders_data.json", '{"id":1,"x":1,"x":2}'),
        ("orders_items_data.json", '[{"id":1},{"id":2,"x":1,"x":2}]'),
    ]
    data_dir = tables(
        api_responses=[
            response(1, DUPLICATE_KEYS_JSON),
            response(2, FORGED_END_MARKER_JSON),
        ],
        landed_files=[
            {"file_id": n, "file_name": name, "content": text}
            for n, (name, text) in enumerate(files, 1)
        ],
    )
    assert rows_of(JOBS[job](plain_session, data_dir), *columns) == expected


@pytest.fixture
def huge_dir(tables) -> str:
    """Write tables where café 1 has one extreme amount and café 2 has amounts that sum inexactly as doubles."""
    orders = [
        order(1, total_amount=HUGE_AMOUNT),
        order(2, "2024-07-20 09:00", total_amount=0.3),
        *[
            order(10 + n, establishment_id=2, total_amount=amount)
            for n, amount in enumerate([0.1, 0.2, 1.005])
        ],
    ]
    lines = [
        line(1, 1, unit_price=HUGE_AMOUNT),
        line(2, 10, menu_item_id=2, unit_price=0.1),
    ]
    menu_fields = {
        "price": "1e30",
        "cost": "2",
        "establishment_id": 1,
        "category": "tea",
    }
    return tables(
        sales_orders=orders,
        sales_orders_items=lines,
        cafes=[{"id": n, "seats": "20"} for n in (1, 2)],
        menu_items=[
            {"id": 1, **menu_fields},
            {"id": 2, **menu_fields, "price": "3", "cost": "1e25"},
        ],
        menu_exports=[{"id": 1, "exported_at": at("2024-01-01"), **menu_fields}],
        api_responses=[
            response(n, {"order": record, "items": lines[n : n + 1]})
            for n, record in enumerate(orders)
        ],
    )


def test_correcting_huge_amount_restores_cent_precision(
    spark, huge_dir, tables, tmp_path
):
    job = JOBS["stream_corrected_cafe_totals"]
    output_dir = str(tmp_path / "out")
    assert rows_of(job(spark, huge_dir, output_dir), "establishment_id", "revenue") == [
        (1, HUGE_AMOUNT),
        (2, 1.31),
    ]
    tables(
        api_responses=[
            response(99, {"order": order(1, total_amount=1.0)}, "2024-07-02 10:00")
        ]
    )
    assert rows_of(job(spark, huge_dir, output_dir), "establishment_id", "revenue") == [
        (1, 1.3),
        (2, 1.31),
    ]


def test_correcting_multiple_huge_amounts_leaves_no_rounding_error(
    spark, tables, tmp_path
):
    def ingest_and_get_revenues(batch_id: int, amounts: dict[int, float]) -> list[list]:
        orders = [
            order(order_id, total_amount=amount) for order_id, amount in amounts.items()
        ]
        data_dir = tables(
            api_responses=[
                response(10 * batch_id + record["id"], {"order": record})
                for record in orders
            ]
        )
        revenue_column_by_job = {
            "stream_corrected_cafe_totals": "revenue",
            "refresh_daily_sales": "revenue_after",
        }
        return [
            rows_of(JOBS[job](spark, data_dir, str(tmp_path / job)), column)
            for job, column in revenue_column_by_job.items()
        ]

    assert (
        ingest_and_get_revenues(1, {1: 1e25, 2: 3e30, 3: 1.7e308, 4: -1.7e308})
        == [[(1e25 + 3e30,)]] * 2
    )
    assert ingest_and_get_revenues(2, {1: 7.0}) == [[(3e30,)]] * 2
    assert ingest_and_get_revenues(3, {2: 5.0}) == [[(12.0,)]] * 2


@pytest.mark.parametrize(
    "job",
    [
        "weekday_period_sales",
        "district_type_sales_cube",
        "payment_method_mix",
        "revenue_per_seat",
        "busiest_hour_per_cafe",
        "monthly_cafe_statements",
        "stream_category_profit",
    ],
)
def test_financial_reports_handle_huge_amounts(spark, huge_dir, job):
    assert JOBS[job](spark, huge_dir).collect()
