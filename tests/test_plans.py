"""Test the physical plan properties that the jobs rely on to scale."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id, year

from tests.building import (
    LARGE_DATA_CONF,
    NO_COALESCE_CONF,
    at,
    line,
    order,
    write_tables,
)
from tests.comparing import assert_matches_expected_sql, rows_of
from tillhouse.catalog import find_jobs
from tillhouse.models import outliers, prices
from tillhouse.operators.history import distinct_orders, aggregate_lines_by_order
from tillhouse.operators.listings import with_listing_in_force, with_recent_listings
from tillhouse.plans import curated, previews, star
from tillhouse.reports import trading
from tillhouse.sources.tables import read_table

JOBS = find_jobs()
ANALYSIS_JOBS = [
    name
    for name, job in JOBS.items()
    if job.__module__.split(".")[1] in ("reports", "quality")
]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_scanned_columns(df: DataFrame) -> list[list[str]]:
    return [
        re.findall(r"(\w+)#", scan)
        for scan in re.findall(r"FileScan parquet \[(.*?)\]", get_executed_plan(df))
    ]


@pytest.mark.parametrize("table", ["cafes", "menu", "orders", "order_items"])
def test_enrichment_has_no_shuffle_or_python_udf(spark, awkward_dir, table):
    assert not re.search(
        "Exchange|Python|Arrow",
        get_executed_plan(JOBS[f"enriched_{table}"](spark, awkward_dir)),
    )


def test_scans_prune_unused_columns(spark, awkward_dir):
    price_list_df = curated.select_menu_price_list(spark, awkward_dir)
    assert get_scanned_columns(price_list_df) == [
        ["id", "name", "price", "price_category"]
    ]
    assert get_scanned_columns(
        previews.distinct_menu_categories(spark, awkward_dir)
    ) == [["category"]]
    assert get_scanned_columns(trading.weekday_period_sales(spark, awkward_dir)) == [
        ["created_at", "establishment_id", "id", "total_amount"],
        ["id", "has_sockets", "has_wifi", "seats"],
    ]


def test_response_body_is_parsed_once_and_large_input_is_not_shuffled(
    spark, monkeypatch, awkward_dir
):
    monkeypatch.setattr("tillhouse.operators.layout.SMALL_BYTES", 0)
    plan = get_executed_plan(
        JOBS["polled_orders"](spark, awkward_dir).filter("id > 0 and total_amount > 0")
    )
    assert plan.count("parseJson") == 1
    assert "Exchange" not in plan


@pytest.fixture(scope="module")
def giant_order_dir(tmp_path_factory) -> str:
    """Write a skewed dataset in which one order has a third of all order lines."""
    lines = [
        line(n, n % 3 and n, menu_item_id=n % 997, quantity=1 + n % 89)
        for n in range(30_000)
    ]
    folder = tmp_path_factory.mktemp("giant")
    for part in range(4):
        write_tables(folder, sales_orders_items=lines[part::4])
    menu_items = [{"id": n, "is_available": "yes"} for n in range(1000)]
    return write_tables(
        folder, sales_orders=[order(n) for n in range(3000)], menu_items=menu_items
    )


@pytest.mark.parametrize("job", [star.join_items_orders])
def test_skewed_order_is_split_across_tasks(spark, settings, giant_order_dir, job):
    settings(LARGE_DATA_CONF | NO_COALESCE_CONF)
    result_df = job(spark, giant_order_dir)
    result_df.collect()
    assert "skew=true" in get_executed_plan(result_df)


@pytest.mark.parametrize("name", ["monthly_cafe_statements"])
def test_hot_key_handling_preserves_results(
    spark, settings, monkeypatch, awkward_dir, name
):
    settings(LARGE_DATA_CONF)
    monkeypatch.setattr("tillhouse.operators.layout.SMALL_BYTES", 0)
    monkeypatch.setattr("tillhouse.operators.joins.CROWDED_ROWS", 3)
    assert_matches_expected_sql(JOBS[name], JOBS[name](spark, awkward_dir), awkward_dir)


@pytest.mark.parametrize("name", ["join_items_orders", "daily_cafe_sales"])
def test_skewed_order_is_excluded_from_order_id_shuffle(
    spark, settings, monkeypatch, giant_order_dir, name
):
    settings(LARGE_DATA_CONF | {"spark.sql.maxMetadataStringLength": "1000"})
    monkeypatch.setattr("tillhouse.operators.layout.SMALL_BYTES", 0)
    result_df = JOBS[name](spark, giant_order_dir)
    assert "Not(EqualTo(order_id,0))" in get_executed_plan(result_df)
    assert_matches_expected_sql(JOBS[name], result_df, giant_order_dir)


SKEWED_ORDER_COUNT = 12_000


@pytest.fixture(scope="module")
def busy_dir(tmp_path_factory) -> str:
    """Write a dataset skewed by one café, one item, one large order and one heavily duplicated order."""
    orders = [
        order(
            n,
            f"2024-07-{1 + n % 28:02} 09:00",
            establishment_id=n % 2 and n % 499,
            total_amount=1.0 + n % 7,
        )
        for n in range(SKEWED_ORDER_COUNT)
    ]
    lines = [
        line(
            n,
            n % 5 and n // 2,
            menu_item_id=(n % 3 and n % 997) if n % 11 else None,
            quantity=1 + n % 4,
        )
        for n in range(2 * SKEWED_ORDER_COUNT)
    ]
    exports = [
        {
            "id": n,
            "exported_at": at(f"2024-07-{day:02}"),
            "price": f"{6 + day + n % 5}",
            "cost": "2",
        }
        for n in range(997)
        for day in (1, 15)
    ]
    return write_tables(
        tmp_path_factory.mktemp("busy"),
        sales_orders=orders + orders[:500] + [orders[7]] * 3000,
        sales_orders_items=lines + lines[:500],
        menu_exports=exports,
        menu_items=[{"id": n, "category": f"kind {n % 3}"} for n in range(997)],
    )


@pytest.fixture
def task_rows(spark, settings, monkeypatch) -> int:
    """Return the per-task row limit for a session with few shuffle partitions.

    Lowers the thresholds so the skewed tables count as large by row count, though not by byte size.
    """
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "2",
        }
    )
    rows_per_task = SKEWED_ORDER_COUNT // (
        2 * max(spark.sparkContext.defaultParallelism, 8)
    )
    monkeypatch.setattr("tillhouse.operators.layout.SMALL_BYTES", 0)
    monkeypatch.setattr("tillhouse.operators.layout.TASK_ROWS", rows_per_task)
    return rows_per_task


def max_partition_rows(df: DataFrame) -> int:
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_order_totals_join_has_bounded_partition_size(spark, busy_dir, task_rows):
    orders_df = distinct_orders(
        read_table(spark, busy_dir, "sales_orders"), "total_amount"
    )
    items_df = read_table(spark, busy_dir, "sales_orders_items")
    units_df = aggregate_lines_by_order(
        items_df, ["quantity"], F.sum("quantity").alias("units")
    )
    assert max_partition_rows(orders_df) <= task_rows
    assert (
        max_partition_rows(
            orders_df.join(units_df, "order_id", "left").filter(
                coalesce("units", lit(1)) > 0
            )
        )
        <= task_rows
    )
    assert_matches_expected_sql(
        trading.daily_cafe_sales, trading.daily_cafe_sales(spark, busy_dir), busy_dir
    )


def test_heavily_duplicated_order_is_excluded_from_order_id_shuffle(
    spark, settings, busy_dir, task_rows
):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    orders_df = distinct_orders(
        read_table(spark, busy_dir, "sales_orders"), "total_amount"
    )
    assert "Not(EqualTo(id,7))" in get_executed_plan(orders_df)
    assert sorted(row.order_id for row in orders_df.collect()) == list(
        range(SKEWED_ORDER_COUNT)
    )


def test_recent_listings_join_has_bounded_partition_size(
    spark, monkeypatch, busy_dir, task_rows
):
    joined_dfs = []

    def join_spy(*args) -> DataFrame:
        joined_dfs.append(with_recent_listings(*args))
        return joined_dfs[-1]

    monkeypatch.setattr(prices, "with_recent_listings", join_spy)
    result_df = prices.price_elasticity(spark, busy_dir)
    # Each sale matches at most two listings.
    assert max_partition_rows(joined_dfs[0]) <= 2 * 2 * task_rows
    assert_matches_expected_sql(prices.price_elasticity, result_df, busy_dir)


def test_outlier_baseline_join_has_bounded_partition_size(
    spark, monkeypatch, busy_dir, task_rows
):
    result_df = outliers.unusual_order_scores(spark, busy_dir)
    assert max_partition_rows(result_df) <= 2 * task_rows
    monkeypatch.undo()
    assert rows_of(result_df) == rows_of(outliers.unusual_order_scores(spark, busy_dir))


@pytest.mark.parametrize("name", ["monthly_cafe_statements"])
def test_as_of_listing_join_has_bounded_partition_size(
    spark, monkeypatch, busy_dir, task_rows, name
):
    joined_dfs = []

    def join_spy(*args, **kwargs) -> DataFrame:
        joined_dfs.append(with_listing_in_force(*args, **kwargs))
        return joined_dfs[-1]

    monkeypatch.setattr(f"{JOBS[name].__module__}.with_listing_in_force", join_spy)
    result_df = JOBS[name](spark, busy_dir)
    # Reference exported_at so the optimiser cannot eliminate the otherwise unused left join.
    assert (
        max_partition_rows(
            joined_dfs[0].filter(
                col("exported_at").isNull() | (year("exported_at") > 0)
            )
        )
        <= 2 * task_rows
    )
    assert_matches_expected_sql(JOBS[name], result_df, busy_dir)
