"""Mix sources to target weights using weighted fair queueing (Demers et al., 1989).

Each source is a queue of documents, reshuffled every epoch. A draw's virtual finish time is
`cumulative words of the source / weight`. Sorting all draws by finish time interleaves the sources
so that every prefix of the order is a fair mix, and an exhausted source's share is redistributed
to the others. The final mix is the prefix that fills the word budget.

Both cumulative sums use range partitioning instead of window functions, so even a very large source
is distributed across tasks.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    xxhash64,
)

from tillhouse.llm.steps import materialise_step, unique_column_name, word_count
from tillhouse.operators.joins import join_dimension
from tillhouse.operators.running import running

WEIGHT_CYCLE = (5, 2, 1)
BUDGET_RATIO = 1.5
MAX_EPOCHS = 2


@dataclass(frozen=True)
class MixResult:
    """The result of `mix_sources`. Holds sampling metadata only, not document text."""

    units: DataFrame
    sources: DataFrame
    draws: DataFrame

    def schedule(self) -> DataFrame:
        """Return each draw's `position` (word offset in training order), `doc_id`, `source`, `epoch` and `words`."""
        return self.draws.select(
            col("words_before").alias("position"), "doc_id", "source", "epoch", "words"
        )

    def report(self) -> DataFrame:
        """Return `doc_id`, `size`, `source_size`, `target`, `taken`, `source` and `copies` for each input row."""
        df = join_dimension(
            join_dimension(self.units, self._copies(), "unit"), self.sources, "queue"
        )
        copies = coalesce("copies", lit(0))
        return df.withColumn("row", explode(sequence(lit(1), "rows"))).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (copies * col("size")).alias("taken"),
            "source",
            copies.alias("copies"),
        )

    def apply(self, documents: DataFrame) -> DataFrame:
        """Return the sampled rows of `documents` with all their columns, repeated once per draw."""
        unit_col = unique_column_name(documents, "unit")
        copies_col = unique_column_name(documents, "copies")
        keyed_df = documents.withColumn(
            unit_col, _sampling_unit_key(word_count(col("text")))
        )
        sampled_df = join_dimension(
            keyed_df, self._copies().toDF(unit_col, copies_col), unit_col, "inner"
        )
        return sampled_df.withColumn(
            copies_col, explode(sequence(lit(1), copies_col))
        ).drop(unit_col, copies_col)

    def _copies(self) -> DataFrame:
        return self.draws.groupBy("unit").agg(count("*").alias("copies"))


def assign_cyclic_weights(
    documents: DataFrame, cycle: Sequence[float] = WEIGHT_CYCLE
) -> DataFrame:
    """Assign each `source` a `weight` from `cycle`, round-robin in code point order with null last."""
    sources = (
        documents.select("source")
        .distinct()
        .select("source", _source_key().alias("queue"), lit(1).alias("one"))
    )
    cycle_index = col("one_before") % len(cycle)
    weight = lit([float(weight) for weight in cycle])[cycle_index]
    return running(sources, ["queue"], sums=["one"]).select(
        "source", weight.alias("weight")
    )


def mix_sources(
    documents: DataFrame,
    weights: DataFrame | Mapping[str | None, float],
    budget_share: float = BUDGET_RATIO,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> MixResult:
    """Sample `budget_share` times the corpus word count, drawing each document at most `max_epochs` times.

    `weights` maps each `source` to a `weight`. A source's `target` is its weighted share of the budget,
    capped at `max_epochs` times its size, with the excess redistributed to the other sources by weight.
    Documents are never split, so a source may miss its target by about one document.

    Null is treated as a regular source. Sources without a positive weight are not sampled. A null or
    empty text has size 0. Rows with the same id, source and size are sampled as one unit. Ties in
    finish time are broken by source, epoch and id, so the mix is deterministic for a given input and
    `seed`. Empty input produces an empty mix.
    """
    if max_epochs < 1 or budget_share < 0:
        raise ValueError("max_epochs must be at least 1, and budget_share not negative")
    if isinstance(weights, Mapping):
        weight_rows = [(source, float(weight)) for source, weight in weights.items()]
        weights = documents.sparkSession.createDataFrame(
            weight_rows, "source string, weight double"
        )

    document_sizes = documents.select(
        "doc_id", "source", word_count(col("text")).alias("size")
    )
    units = document_sizes.groupBy("doc_id", "source", "size").agg(
        count("*").alias("rows")
    )
    derived_cols = {
        "unit": _sampling_unit_key(col("size")),
        "queue": _source_key(),
        "words": col("size") * col("rows"),
    }
    units = materialise_step(units.withColumns(derived_cols), "units")
    budget = budget_share * (units.agg(F.sum("words")).first()[0] or 0)
    sources = _compute_source_targets(units, weights, budget, max_epochs)

    candidates = join_dimension(
        units, sources.filter("weight > 0").select("queue", "weight"), "queue", "inner"
    )
    candidates = candidates.withColumn(
        "epoch", explode(sequence(lit(0), lit(max_epochs - 1)))
    )
    hashed_df = candidates.withColumn("lot", xxhash64("unit", "epoch", lit(seed)))
    finish_times = running(
        hashed_df, ["epoch", "lot", "unit"], by=["queue"], sums=["words"]
    ).select(
        ((col("words_before") + col("words")) / col("weight")).alias("finish"),
        *["queue", "epoch", "unit", "doc_id", "source", "words"],
    )
    ordered_df = running(
        finish_times, ["finish", "queue", "epoch", "unit"], sums=["words"]
    )
    draws = ordered_df.filter(col("words_before") + col("words") / 2 < budget)
    return MixResult(units, sources, draws)


def _source_key() -> Column:
    """Return a non-null key for `source` that sorts the null source last."""
    return coalesce(concat(lit("+"), "source"), lit("null"))


def _sampling_unit_key(size: Column) -> Column:
    """Return a non-null composite key for a sampling unit. Assumes ids and sizes contain no colons."""
    return concat_ws(
        ":",
        coalesce(col("doc_id").cast("string"), lit("")),
        size.cast("string"),
        _source_key(),
    )


def _compute_source_targets(
    units: DataFrame, weights: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Return each queue's `source_size`, `weight` and `target`, allocating the budget by water-filling."""
    source_sizes = units.groupBy("queue").agg(F.sum("words").alias("source_size"))
    weights = weights.groupBy(_source_key().alias("queue")).agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = join_dimension(source_sizes, weights, "queue").withColumns(
        {
            "weight": greatest("weight", lit(0.0)),
            "supply": col("source_size") * max_epochs,
        }
    )
    sources = materialise_step(sources, "sources")
    # For each source, compute a candidate water level (words per unit weight) assuming exactly the preceding
    # sources are exhausted. No candidate exceeds the true level and one equals it, so take the maximum.
    running_totals = running(
        sources.filter("weight > 0"),
        [expr("supply / weight"), "queue"],
        sums=["supply", "weight"],
    )
    remaining_weight = greatest(col("weight_total") - col("weight_before"), "weight")
    water_level = (
        running_totals.agg(
            F.max((budget - col("supply_before")) / remaining_weight)
        ).first()[0]
        or 0.0
    )
    return sources.withColumn(
        "target", least(col("supply").cast("double"), col("weight") * water_level)
    )
