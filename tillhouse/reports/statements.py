"""Monthly financial statements per cafe, using menu costs as of each order's timestamp."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, trunc, when

from tillhouse.functions.money import exact_row_sum, sum_to_cents, round_to_cents
from tillhouse.functions.rules import line_total
from tillhouse.functions.times import month_label
from tillhouse.operators.history import cafe_orders, lines_with_orders
from tillhouse.operators.listings import with_listing_in_force
from tillhouse.sinks.warehouse import ParquetWarehouse
from tillhouse.sources.tables import read_table
from tillhouse.workspace import new_folder

STATEMENTS_TABLE = "cafe_statements"


def build_monthly_statements(
    items: DataFrame, orders: DataFrame, menu_exports: DataFrame
) -> DataFrame:
    """Compute sales, refunds, cost of goods and gross profit per cafe and month.

    Each line is costed with an as-of join to its item's latest listing at order time, so a later menu
    export never changes a closed month. A line with no parseable cost in that listing is `uncosted`:
    it counts as a sale or refund but is excluded from gross profit.
    """
    priced_lines = items.dropna(subset=["quantity", "unit_price"])
    order_lines = lines_with_orders(
        priced_lines, cafe_orders(orders), "menu_item_id", "quantity", "unit_price"
    )
    costed_lines = with_listing_in_force(
        order_lines, menu_exports, amount="cost", how="left", lines=priced_lines
    )
    costed_lines = costed_lines.withColumn(
        "total", line_total(col("quantity"), col("unit_price"))
    )

    def sum_totals_where(condition: Column) -> Column:
        return sum_to_cents(when(condition, col("total")))

    monthly_totals = costed_lines.groupBy(
        "establishment_id", trunc("order_date", "month").alias("month")
    ).agg(
        sum_totals_where(col("total") > 0).alias("sales"),
        sum_totals_where(col("total") < 0).alias("refunds"),
        sum_totals_where(col("menu_cost").isNull()).alias("uncosted_amount"),
        sum_to_cents(col("quantity") * col("menu_cost")).alias("cost_of_goods"),
    )
    profit = exact_row_sum(
        col("sales"), col("refunds"), -col("uncosted_amount"), -col("cost_of_goods")
    )
    return monthly_totals.select(
        "establishment_id",
        month_label(col("month")).alias("order_month"),
        *["sales", "refunds", "uncosted_amount", "cost_of_goods"],
        round_to_cents(profit).alias("gross_profit"),
    )


def monthly_cafe_statements(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite and return the monthly cafe statements table."""
    tables = [
        read_table(spark, data_dir, name)
        for name in ("sales_orders_items", "sales_orders", "menu_exports")
    ]
    warehouse = ParquetWarehouse(spark, output_dir or new_folder(spark, "statements"))
    warehouse.replace(STATEMENTS_TABLE, build_monthly_statements(*tables))
    return warehouse.read(STATEMENTS_TABLE)
