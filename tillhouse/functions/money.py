"""Arithmetic for monetary amounts.

Amounts are stored as doubles but summed as decimals, so totals do not depend on partitioning or
batching. Rounding is half away from zero, based on the double's shortest decimal representation:
1.005 rounds to 1.01. Sums cast back to double can be re-aggregated without loss, up to 15 digits.

An amount that overflows the decimal type is almost certainly a till error, but it must not fail the
job or be dropped. Such amounts are summed separately, as doubles, in the sum's *excess* component.
Floating-point addition is not reversible, so the excess must be recomputed when one of these amounts
is retracted from a running total.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    coalesce,
    col,
    collect_list,
    floor,
    lit,
    log2,
    sort_array,
    struct,
    try_multiply,
    when,
)

# A scale of 6 preserves every real price and removes floating-point noise such as 12.100000000000001.
DECIMAL_SCALE = 6
CENTS_SCALE = 2
_MAX_INTEGER_DIGITS = 22


def exact(amount: Column, places: int = DECIMAL_SCALE) -> Column:
    """Cast the amount to decimal, returning 0 if it overflows (see `excess`)."""
    return (
        when(exceeds_decimal_range(amount), 0)
        .otherwise(amount)
        .cast(f"decimal({_MAX_INTEGER_DIGITS + places},{places})")
    )


def excess(amount: Column) -> Column:
    """Return the amount as a double if it overflows the decimal type, otherwise 0."""
    return when(exceeds_decimal_range(amount), amount.cast("double")).otherwise(0.0)


def exceeds_decimal_range(amount: Column) -> Column:
    return F.abs(amount) >= 10.0**_MAX_INTEGER_DIGITS


def split_sum(
    amount: Column, name: str, places: int = DECIMAL_SCALE
) -> tuple[Column, Column]:
    """Aggregate amounts into a decimal sum `name` and an overflow sum `<name>_excess`, treating nulls as 0.

    Each component can be incremented independently, so running totals are stored in this form.
    """
    components = {name: exact(amount, places), f"{name}_excess": excess(amount)}
    return tuple(
        coalesce(F.sum(component), lit(0)).alias(col_name)
        for col_name, component in components.items()
    )


def recompute_excess(
    totals_df: DataFrame,
    name: str,
    source_df: DataFrame,
    amount: str,
    keys: Sequence[str],
) -> DataFrame:
    """Recompute the per-key `split_sum` excess in `totals_df` from all contributing rows in `source_df`.

    Overflowing amounts are grouped by binary exponent and summed as integers. The subtotals are then added
    in descending order of exponent, so the result is deterministic. Predicate pushdown skips files with
    no overflowing amounts.
    """
    group_key = struct(*keys).alias("_key")
    amount_col = col(amount)
    threshold = 10.0**_MAX_INTEGER_DIGITS
    overflow_df = source_df.filter(
        (amount_col >= threshold) | (amount_col <= -threshold)
    )
    # A double has a 53-bit significand, so each amount is an exact integer multiple of its unit.
    overflow_df = overflow_df.select(
        group_key,
        amount_col,
        F.pow(2.0, floor(log2(F.abs(amount_col))) - 60).alias("unit"),
    )
    scaled_sum = F.sum(
        (amount_col / col("unit")).try_cast("long").cast("decimal(28)")
    ).cast("double")
    subtotals_df = overflow_df.groupBy("_key", "unit").agg(
        coalesce(scaled_sum * col("unit"), F.sum(amount_col)).alias("total")
    )
    sorted_subtotals = sort_array(collect_list(struct("unit", "total")), asc=False)[
        "total"
    ]
    excess_sum = aggregate(sorted_subtotals, lit(0.0), lambda acc, x: acc + x)
    excess_df = subtotals_df.groupBy("_key").agg(excess_sum.alias("_fresh"))
    joined_df = totals_df.select("*", group_key).join(excess_df, "_key", "left")
    return joined_df.withColumn(f"{name}_excess", coalesce("_fresh", lit(0.0))).drop(
        "_key", "_fresh"
    )


def split_sum_ddl(name: str) -> str:
    """Return the DDL for the two columns of a `split_sum`."""
    return f"{name} decimal(38,{DECIMAL_SCALE}), {name}_excess double"


def combine_split_sum(name: str) -> Column:
    """Combine the two columns of a `split_sum` into a single double."""
    return col(name).cast("double") + col(f"{name}_excess")


def finalize_split_sums(df: DataFrame, *names: str) -> DataFrame:
    """Replace the two columns of each named `split_sum` with a single amount rounded to cents."""
    amounts = {name: round_to_cents(combine_split_sum(name)) for name in names}
    return df.withColumns(amounts).drop(*[f"{name}_excess" for name in names])


def exact_sum(amount: Column, places: int = DECIMAL_SCALE) -> Column:
    """Sum the amounts in a group, rounding each to `places` decimal places and treating nulls as 0."""
    decimal_sum, excess_sum = split_sum(amount, "sum", places)
    return decimal_sum.cast("double") + excess_sum


def exact_row_sum(*amounts: Column) -> Column:
    """Sum amount columns row-wise, returning null if any of them is null."""
    return sum(map(exact, amounts)).cast("double") + sum(map(excess, amounts))


def exact_array_sum(amounts: Column, places: int = DECIMAL_SCALE) -> Column:
    """Sum the elements of an array with the same semantics as `exact_sum`."""
    decimal_type = f"decimal(37,{places})"
    non_null_amounts = array_compact(amounts)
    decimal_sum = aggregate(
        non_null_amounts,
        lit(0).cast(decimal_type),
        lambda acc, x: (acc + exact(x, places)).cast(decimal_type),
    )
    return decimal_sum.cast("double") + aggregate(
        non_null_amounts, lit(0.0), lambda acc, x: acc + excess(x)
    )


def exact_product(quantity: Column, amount: Column) -> Column:
    """Multiply an amount by an integer quantity, returning null if either is null."""
    product = try_multiply(quantity, exact(amount)).cast("double")
    return coalesce(product + quantity * excess(amount), quantity * amount)


def round_to_cents(amount: Column) -> Column:
    """Round the amount to cents and cast it to double for reporting."""
    return F.round(amount, CENTS_SCALE).cast("double")


def sum_to_cents(amount: Column) -> Column:
    """Sum the amounts in a group, treating nulls as 0, and round the total to cents."""
    return round_to_cents(exact_sum(amount))
