"""Tests that bucketed fact tables join without a shuffle and avoid bucket skew."""

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.building import create_df, line, order
from tests.comparing import rows_of
from tests.stopping import stop_before_commit
from tillhouse import schemas
from tillhouse.plans import bucketed
from tillhouse.sinks.warehouse import ParquetWarehouse


@pytest.fixture
def sales(spark, tmp_path, monkeypatch) -> bucketed.BucketedSales:
    monkeypatch.setattr(bucketed, "SMALLEST_PART", 10)
    return bucketed.BucketedSales(
        ParquetWarehouse(spark, str(tmp_path / "Joe's sales"))
    )


def create_order_batch(spark, orders: list[dict], lines: list[dict]) -> tuple:
    return create_df(spark, schemas.ORDER, orders), create_df(
        spark, schemas.ORDER_ITEM, lines
    )


def assert_no_exchange(df) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert (
        "Exchange" not in plan
        and "SortMergeJoin" in plan
        and plan.count("Bucketed: true") == 2
    )


def test_new_session_joins_without_shuffle_and_skewed_orders_are_split(spark, sales):
    # Skew the join key: a third of the lines belong to one order, and another third have a null order ID.
    lines = [line(n, [0, None, n][n % 3]) for n in range(9000)]
    sales.replace(
        *create_order_batch(
            spark, [order(n, total_amount=n) for n in range(3000)] * 2, lines
        ),
        buckets=8
    )

    joined_df = bucketed.BucketedSales(
        ParquetWarehouse(spark.newSession(), sales.warehouse.root)
    ).lines_with_orders()
    assert_no_exchange(joined_df)
    expected = [
        (
            item["id"],
            float(item["order_id"]) if item["order_id"] in range(3000) else None,
        )
        for item in lines
    ]
    assert rows_of(joined_df, "item_id", "total_amount") == expected
    partition_sizes = [
        count for _, count in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) == 8 and max(partition_sizes) < 2 * 9000 / 8
    assert sales.orders().count() == 3000 and not [
        t for t in spark.catalog.listTables() if not t.isTemporary
    ]


def test_lines_join_to_orders_across_batches_and_failed_commits(spark, sales):
    def make_lines(start_id: int, order_id: int, count: int) -> list[dict]:
        return [line(start_id + n, order_id) for n in range(count)]

    # Order 1 becomes a hot key after it is stored, and order 2 before it arrives. Order 3 arrives twice.
    first_batch = [order(1), order(3)], make_lines(0, 1, 1) + make_lines(
        100, 2, 80
    ) + make_lines(200, 3, 2)
    second_batch = [order(2), order(3, total_amount=99.0)], make_lines(
        300, 1, 90
    ) + make_lines(400, 2, 30) + make_lines(500, 4, 1)
    sales.append(*create_order_batch(spark, *first_batch))
    with stop_before_commit():
        sales.append(*create_order_batch(spark, *second_batch))
    assert sales.lines_with_orders().count() == 83
    sales.append(*create_order_batch(spark, *second_batch))

    for _ in range(2):
        assert_no_exchange(sales.lines_with_orders())
        counts_df = (
            sales.lines_with_orders()
            .groupBy("order_id", "order_found", "total_amount")
            .count()
        )
        assert rows_of(counts_df) == [
            (1, True, 10.0, 91),
            (2, True, 10.0, 110),
            (3, True, 10.0, 2),
            (4, False, None, 1),
        ]
        sales.warehouse.compact(bucketed.LINES_TABLE)
    assert len(sales.warehouse.release().paths(bucketed.LINES_TABLE)) == 1
