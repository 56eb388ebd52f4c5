"""Audits for orphaned foreign keys and gaps in the order id sequence."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    count_distinct,
    count_if,
    explode,
    expr,
    getbit,
    lit,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    when,
)

from tillhouse.operators.joins import salted_lookup
from tillhouse.operators.running import running
from tillhouse.sources.tables import read_table

# Relationship name -> (child table, foreign key column, parent table whose `id` it references).
RELATIONSHIPS = {
    "item_order": ("sales_orders_items", "order_id", "sales_orders"),
    "item_menu": ("sales_orders_items", "menu_item_id", "menu_items"),
    "order_cafe": ("sales_orders", "establishment_id", "cafes"),
    "menu_cafe": ("menu_items", "establishment_id", "cafes"),
}


def referential_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each foreign key value with no parent row, including null, and its child row count."""

    def find_orphans(relationship: str) -> DataFrame:
        child_table, foreign_key, parent_table = RELATIONSHIPS[relationship]
        child_keys = read_table(spark, data_dir, child_table).select(
            lit(relationship).alias("relationship"),
            col(foreign_key).alias("missing_key"),
            "id",
        )
        parent_keys = read_table(spark, data_dir, parent_table).select(
            col("id").alias("missing_key")
        )
        return salted_lookup(
            child_keys, parent_keys.distinct(), "missing_key", "left_anti"
        )

    # Deduplicate last, when only the orphaned rows are left to shuffle.
    return (
        reduce(DataFrame.unionByName, map(find_orphans, RELATIONSHIPS))
        .groupBy("relationship", "missing_key")
        .agg(
            count_distinct("id").alias("child_rows"),
            F.min("id").alias("first_child_id"),
        )
    )


def _gap_boundary_ids(order_ids: DataFrame, referenced_ids: DataFrame) -> DataFrame:
    """Return the boundary ids of each run of consecutive orders, plus ids referenced only by lines.

    Ids are packed into 64-bit bitmaps before the shuffle, and a run's interior ids are not emitted.
    `order_id` is set only if the order exists, and `opens_run` flags a possible start of a run.
    """
    word_index = shiftright("id", 6).alias("word")
    bit_mask = expr("shiftleft(1L, int(id & 63))")
    empty_mask = lit(0)
    bitmaps = (
        order_ids.select(
            word_index, bit_mask.alias("orders"), empty_mask.alias("named")
        )
        .unionByName(
            referenced_ids.select(
                word_index, empty_mask.alias("orders"), bit_mask.alias("named")
            )
        )
        .groupBy("word")
        .agg(bit_or("orders").alias("orders"), bit_or("named").alias("named"))
    )
    order_bits = col("orders")
    position = col("position")
    predecessor_bits = shiftleft(order_bits, 1)
    interior_bits = order_bits.bitwiseAND(predecessor_bits).bitwiseAND(
        shiftrightunsigned(order_bits, 1)
    )
    output_bits = order_bits.bitwiseOR(col("named")).bitwiseXOR(interior_bits)
    exploded = bitmaps.withColumn("position", explode(sequence(lit(0), lit(63))))
    decoded_id = shiftleft("word", 6) + position
    is_order = getbit(order_bits, position) == 1
    return exploded.filter(getbit(output_bits, position) == 1).select(
        decoded_id.alias("id"),
        when(is_order, decoded_id).alias("order_id"),
        (is_order & (getbit(predecessor_bits, position) == 0)).alias("opens_run"),
    )


def missing_order_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each gap in the order id sequence and how many of its ids are referenced by order lines."""
    order_ids = read_table(spark, data_dir, "sales_orders").select("id")
    referenced_ids = read_table(spark, data_dir, "sales_orders_items").select(
        col("order_id").alias("id")
    )
    boundary_ids = running(
        _gap_boundary_ids(order_ids, referenced_ids.dropna()),
        ["id"],
        maxima=["order_id"],
    )

    gap_start = col("order_id_before") + 1
    closes_gap = col("opens_run") & (col("id") > gap_start)
    in_gap = col("order_id").isNull()
    return (
        boundary_ids.filter(gap_start.isNotNull() & (closes_gap | in_gap))
        .groupBy(gap_start.alias("gap_start"))
        .agg(
            (F.max("order_id") - 1).alias("gap_end"),
            count_if(in_gap).alias("ids_with_items"),
        )
        .filter(col("gap_end").isNotNull())
        .select(
            "gap_start",
            "gap_end",
            (col("gap_end") - col("gap_start") + 1).alias("missing_ids"),
            "ids_with_items",
        )
    )
