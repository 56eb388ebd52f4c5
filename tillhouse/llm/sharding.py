"""Partition a corpus into balanced shards with similar metadata, using a k-d tree.

Each tree node covers a contiguous range of shards. All nodes of a level are split together, each
along its widest dimension at the byte-weighted median; a node with an odd number of shards is split
proportionally instead. The medians are exact: a weighted histogram locates the bins around each
median, and only the contents of those bins are sorted. Both steps use range-partitioned running
sums, so no node, source or value has to fit in a single task. Only metadata is shuffled.

The tree assigns *units*, each consisting of all rows with identical text. A unit that straddles a
median goes entirely to one side, and its neighbours are rebalanced to compensate. A unit larger
than the target shard size gets a dedicated shard.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_max,
    array_position,
    broadcast,
    coalesce,
    col,
    count,
    first,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    struct,
    substring,
    to_json,
    when,
)
from pyspark.sql.types import NumericType

from tillhouse.llm.steps import (
    materialise_step,
    text_digest,
    unique_column_name,
    text_or_empty,
)
from tillhouse.operators.joins import join_dimension
from tillhouse.operators.running import running
from tillhouse.workspace import release

DIMENSIONS = ("lang", "source", "size")
# Bytes added to each document's text size to account for its id.
ROW_OVERHEAD_BYTES = 8


def assign_shards(
    documents: DataFrame,
    shards: int | None = None,
    target_bytes: int | None = None,
    dimensions: Sequence[str] = DIMENSIONS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return `doc_id`, the `keep` columns, `size`, `shard` and `slot` (position in the shard) for each row.

    Pass either the number of `shards` or the `target_bytes` per shard. A row's size is the UTF-8 byte
    length of its text (0 for null) plus `ROW_OVERHEAD_BYTES`. `dimensions` lists column names, or `size`.
    The width of a numeric dimension is its range, and that of any other is its cardinality, both
    relative to the whole corpus.

    Rows with identical text always share a shard and are placed by their minimum metadata values; null
    text is treated as empty. Null metadata sorts first. Ties are broken by text hash and then by id, and
    each duplicate row gets its own slot. Texts are never split, so a very long or heavily duplicated text
    produces an oversized shard, and very small inputs leave some shards empty. Empty input returns no rows.
    """
    if (shards is None) == (target_bytes is None) or (shards or target_bytes or 0) < 1:
        raise ValueError("give either shards or target_bytes, as a positive number")
    size = (octet_length(text_or_empty()).cast("long") + ROW_OVERHEAD_BYTES).alias(
        "size"
    )
    axes = [f"axis_{index}" for index in range(len(dimensions))]
    passthrough_columns = [
        name
        for name in dict.fromkeys(["doc_id", *keep])
        if name.lower() not in ("size", "shard", "slot")
    ]
    metadata = documents.select(
        struct(*passthrough_columns).alias("kept"),
        size,
        text_digest(text_or_empty()).alias("unit"),
        monotonically_increasing_id().alias("row"),
        *[
            (size if name == "size" else col(name)).alias(axis)
            for name, axis in zip(dimensions, axes)
        ],
    )
    metadata = materialise_step(metadata, "metadata")
    units = metadata.groupBy("unit").agg(
        F.sum("size").alias("bytes"), *[F.min(axis).alias(axis) for axis in axes]
    )
    units = materialise_step(units, "units")
    total_bytes = units.agg(F.sum("bytes")).first()[0] or 0
    unit_shards = _assign_units_to_shards(
        units,
        axes,
        total_bytes,
        shards or max(math.ceil(total_bytes / target_bytes), 1),
    )

    with_shards = join_dimension(
        metadata.select("kept", "size", "unit", "row", lit(1).alias("one")),
        unit_shards,
        "unit",
    )
    with_slots = running(
        with_shards, ["unit", col("kept.doc_id"), "row"], by=["shard"], sums=["one"]
    )
    return with_slots.select("kept.*", "size", "shard", col("one_before").alias("slot"))


def write_shards(documents: DataFrame, path: str, **options) -> None:
    """Write the documents to a new directory as one Parquet file per shard, sorted by slot.

    `options` are passed to `assign_shards`. Existing `shard` and `slot` columns are replaced.
    """
    documents = documents.drop("shard", "slot")
    key_column = unique_column_name(documents, "key")
    row_column = unique_column_name(documents, "row")
    keyed = documents.withColumn(key_column, text_digest(to_json(struct("*"))))
    assignments = assign_shards(keyed, keep=[key_column], **options).select(
        key_column, "shard", "slot"
    )
    distinct_rows = keyed.groupBy(key_column).agg(
        first(struct(*[documents[name] for name in documents.columns])).alias(
            row_column
        )
    )
    sharded = join_dimension(assignments, distinct_rows, key_column).select(
        f"{row_column}.*", "shard", "slot"
    )
    sharded.repartition("shard").sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(path)


def _assign_units_to_shards(
    units: DataFrame, axes: Sequence[str], total_bytes: int, shards: int
) -> DataFrame:
    """Return the `shard` of each `unit`. Oversized units get dedicated shards, which are numbered last."""
    oversized_count = 0
    bytes_per_shard = total_bytes // shards
    while True:
        oversized = units.filter(col("bytes") > bytes_per_shard)
        new_count, oversized_bytes = oversized.agg(count("*"), F.sum("bytes")).first()
        if new_count == oversized_count:
            break
        oversized_count = new_count
        bytes_per_shard = (total_bytes - oversized_bytes) // (shards - new_count)

    tree = _build_partition_tree(
        units.filter(col("bytes") <= bytes_per_shard), axes, shards - oversized_count
    )
    unit_shards = tree.select("unit", col("node").alias("shard"))
    if not oversized_count:
        return unit_shards
    numbered = running(
        oversized.select("unit", lit(1).alias("one")), ["unit"], sums=["one"]
    )
    return unit_shards.union(
        numbered.select(
            "unit", (col("one_before") + shards - oversized_count).cast("int")
        )
    )


def _build_partition_tree(
    units: DataFrame, axes: Sequence[str], shards: int
) -> DataFrame:
    """Assign every unit to a leaf. A node is defined by its first shard (`node`) and shard count (`leaves`)."""
    # Materialise the root so that Spark cannot constant-fold `node`, which would remove the join key.
    units = materialise_step(
        units.withColumns({"node": lit(0), "leaves": lit(shards)}), "nodes"
    )
    numeric_flags = [
        isinstance(units.schema[axis].dataType, NumericType) for axis in axes
    ]
    ranges = [
        _axis_range(axis, is_numeric) for axis, is_numeric in zip(axes, numeric_flags)
    ]
    corpus_ranges = units.agg(count("*"), *ranges).first()[1:]
    widths = [
        coalesce(node_range / (corpus_range or 1.0), lit(0.0))
        for node_range, corpus_range in zip(ranges, corpus_ranges)
    ]
    widths = array(*widths, lit(0.0))

    # A bin is one value of the widest axis. Many units share a categorical value, so salt it with the digest's first byte.
    split_values = [
        when(col("widest") == index, col(axis)).alias(axis)
        for index, axis in enumerate(axes)
    ]
    is_numeric_split = col("widest").isin(
        [index for index, is_numeric in enumerate(numeric_flags) if is_numeric]
    )
    bin_key = struct(
        *split_values, when(~is_numeric_split, substring("unit", 1, 1)).alias("part")
    )

    for _ in range((shards - 1).bit_length()):
        # Both broadcast tables have one row per node, so their size is bounded by the number of shards.
        split_axes = units.groupBy("node").agg(
            (array_position(widths, array_max(widths)) - 1).alias("widest")
        )
        split_bounds = materialise_step(
            _find_split_bounds(units.join(broadcast(split_axes), "node"), bin_key),
            "borders",
        )
        assigned = _assign_child_nodes(
            units.join(broadcast(split_bounds), "node"), bin_key
        )
        children = assigned.select(
            *["unit", "bytes", *axes],
            (
                col("node") + when(col("up"), _lower_child_leaf_count()).otherwise(0)
            ).alias("node"),
            when(col("up"), col("leaves") - _lower_child_leaf_count())
            .otherwise(_lower_child_leaf_count())
            .alias("leaves"),
        )
        previous_units, units = units, materialise_step(children, "nodes")
        release(previous_units, split_bounds)
    return units


def _lower_child_leaf_count() -> Column:
    return (col("leaves") / 2).cast("int")


def _lower_child_target_bytes() -> Column:
    """Return the number of a node's bytes that its lower child should receive."""
    return col("bytes_total").cast("double") * _lower_child_leaf_count() / col("leaves")


def _find_split_bounds(units: DataFrame, bin_key: Column) -> DataFrame:
    """Return each node's `first` and `last` candidate split bin, the bytes `below` them and its `total` bytes.

    The unit that straddles the split point shifts it by its own size, so the shift is bounded by the
    largest unit in that bin.
    """
    bins = units.groupBy("node", "leaves", "widest", bin_key.alias("bin"))
    bin_sizes = bins.agg(
        F.sum("bytes").alias("bytes"), F.max("bytes").alias("heaviest")
    )
    histogram = running(bin_sizes, ["bin"], by=["node"], sums=["bytes"])
    start = col("bytes_before")
    end = col("bytes_before") + col("bytes")
    margin = col("reach")
    margins = histogram.filter(
        (start <= _lower_child_target_bytes()) & (_lower_child_target_bytes() < end)
    ).select("node", col("heaviest").alias("reach"))
    candidate_bins = histogram.join(broadcast(margins), "node").filter(
        (start <= _lower_child_target_bytes() + margin)
        & (_lower_child_target_bytes() - margin <= end)
    )
    return candidate_bins.groupBy(
        "node", "widest", col("bytes_total").alias("total")
    ).agg(
        F.min("bin").alias("first"),
        F.max("bin").alias("last"),
        F.min(start).alias("below"),
    )


def _assign_child_nodes(units: DataFrame, bin_key: Column) -> DataFrame:
    """Add `up`, true for units assigned to the upper child. Only units within the split bounds are shuffled."""
    is_within_bounds = bin_key.between(col("first"), col("last"))
    within_bounds = running(
        units.filter(is_within_bounds), [bin_key, "unit"], by=["node"], sums=["bytes"]
    )
    within_bounds = within_bounds.withColumns(
        {
            "bytes_before": col("bytes_before") + col("below"),
            "bytes_total": col("total"),
        }
    )
    outside_bounds = units.filter(~is_within_bounds).withColumn(
        "up", bin_key > col("last")
    )
    return outside_bounds.union(
        _split_at_target(within_bounds).select(*outside_bounds.columns)
    )


def _split_at_target(units: DataFrame) -> DataFrame:
    """Add `up`, true for units whose midpoint is at or beyond their node's split point.

    The unit that straddles the split point is moved to the far end of its side, so that the split
    falls among the remaining units.
    """
    offset = col("bytes_before")
    size = col("bytes")
    split_point = _lower_child_target_bytes()
    boundary_units = units.filter(
        (offset < split_point) & (split_point < offset + size)
    ).select(
        "node",
        struct(
            offset.alias("before"),
            size.alias("size"),
            (offset + size / 2 >= split_point).alias("up"),
        ).alias("it"),
    )
    boundary_unit = col("it")
    adjusted_offset = (
        when(
            offset == boundary_unit.before,
            when(boundary_unit.up, col("bytes_total")).otherwise(-size),
        )
        .when(
            boundary_unit.up & (offset > boundary_unit.before),
            offset - boundary_unit["size"],
        )
        .when(
            ~boundary_unit.up & (offset < boundary_unit.before),
            offset + boundary_unit["size"],
        )
        .otherwise(offset)
    )
    return units.join(broadcast(boundary_units), "node", "left").withColumn(
        "up", adjusted_offset + size / 2 >= split_point
    )


def _axis_range(axis: str, is_numeric: bool) -> Column:
    if not is_numeric:
        return greatest(approx_count_distinct(axis) - 1, lit(0)).cast("double")
    value = col(axis).cast("double")
    finite_value = when(F.abs(value) < math.inf, value)
    return F.max(finite_value) - F.min(finite_value)
