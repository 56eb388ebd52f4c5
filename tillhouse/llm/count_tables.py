"""A persisted stupid-backoff model, stored as one hash-partitioned count table per n-gram order.

Documents are scored with regular joins: their n-grams are exploded and joined to each order's table,
then word scores are summed per document. The scores match those from `backoff`, which is several
times cheaper when counting and scoring in a single run but does not persist a model.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    lag,
    least,
    lit,
    log10,
    monotonically_increasing_id,
    try_divide,
    when,
)

from tillhouse.llm.backoff import BACKOFF_FACTOR, NGRAM_ORDER
from tillhouse.llm.steps import materialise_step
from tillhouse.llm.words import LOWERCASE_TABLE, Words, iter_slices
from tillhouse.operators.joins import join_dimension


@dataclass(frozen=True)
class NgramCountTables:
    """N-gram count tables stored under `path`. Only tables up to `order` are used."""

    spark: SparkSession
    path: str
    order: int = NGRAM_ORDER

    def write(self, corpus_df: DataFrame) -> None:
        """Count all n-grams in the `text` column and write them to a new directory, without pruning."""
        texts_df = corpus_df.select(lit(0).cast("long").alias("row"), "text")
        for n in range(1, self.order + 1):
            _explode_ngrams(texts_df, n).groupBy("gram").count().write.parquet(
                f"{self.path}/n={n}", compression="zstd"
            )

    def counts(self, n: int) -> DataFrame:
        """Read the table for order `n`, with each n-gram's hash (`gram`) and `count`."""
        return self.spark.read.schema("gram long, count long").parquet(
            f"{self.path}/n={n}"
        )

    def score(
        self,
        documents_df: DataFrame,
        backoff: float = BACKOFF_FACTOR,
        leave_own_out: bool = False,
    ) -> DataFrame:
        """Score documents with the same output and edge case handling as `backoff.score_documents`.

        Set `leave_own_out` for documents in the counted corpus, to exclude each one's own n-grams from its counts.
        """
        row_id = monotonically_increasing_id().alias("row")
        texts_df = materialise_step(
            documents_df.select(
                col("doc_id").cast("long").alias("doc_id"), "text", row_id
            ),
            "texts",
        )
        corpus_words = self.counts(1).agg(F.sum("count")).first()[0] or 0
        orders = range(1, self.order + 1)

        def lookup_counts(n: int) -> DataFrame:
            """Return the end position and count of each n-gram found in the corpus; unigrams keep all positions."""
            count = coalesce("count", lit(0)) - col("own") * int(leave_own_out)
            joined_df = join_dimension(
                _explode_ngrams(texts_df, n), self.counts(n), "gram"
            ).filter((count > 0) | lit(n == 1))
            return materialise_step(
                joined_df.select("row", "place", count.alias(f"seen_{n}")), "seen"
            )

        matches_df = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True),
            map(lookup_counts, orders),
        ).repartition("row")
        words_df = matches_df.groupBy("row", "place").agg(
            *[F.max(f"seen_{n}").alias(f"seen_{n}") for n in orders]
        )

        doc_window = Window.partitionBy("row")
        max_context_length = least("place", lit(self.order - 1))
        effective_corpus_words = corpus_words - F.count("*").over(doc_window) * int(
            leave_own_out
        )
        relative_freq = greatest("seen_1", lit(1)) / greatest(
            effective_corpus_words, lit(1)
        )
        matched_context_length = lit(0)
        for n in orders[1:]:
            relative_freq = coalesce(
                try_divide(
                    f"seen_{n}", lag(f"seen_{n - 1}").over(doc_window.orderBy("place"))
                ),
                relative_freq,
            )
            matched_context_length = when(
                col(f"seen_{n}").isNotNull(), n - 1
            ).otherwise(matched_context_length)
        word_scores_df = words_df.select(
            "row",
            relative_freq.alias("share"),
            (max_context_length - matched_context_length).alias("steps_back"),
        )
        totals_df = word_scores_df.groupBy("row").agg(
            F.count("*").alias("n_words"),
            count_if(col("steps_back") > 0).alias("n_backed_off"),
            F.sum(log10(col("share") * F.pow(backoff, "steps_back"))).alias(
                "log10_score"
            ),
        )
        scores_df = (
            texts_df.select("row", "doc_id")
            .join(totals_df, "row", "left")
            .fillna(0, totals_df.columns)
            .drop("row")
        )
        return scores_df.withColumn(
            "perplexity", F.pow(10, -try_divide("log10_score", "n_words"))
        )


def _explode_ngrams(texts_df: DataFrame, n: int) -> DataFrame:
    """Return one row per n-gram: document ID (`row`), end position (`place`), hash (`gram`) and in-document count (`own`)."""

    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                words = Words.of(batch["text"][row_slice], LOWERCASE_TABLE)
                *_, ngrams = words.ngram_hashes(n)
                is_complete = words.places() >= n - 1
                doc_indices = words.owners()[is_complete]
                positions = words.places()[is_complete]
                ngrams = ngrams[is_complete]
                ngram_indices = np.unique(ngrams, return_inverse=True)[1]
                _, pair_indices, in_doc_counts = np.unique(
                    doc_indices << 32 | ngram_indices,
                    return_inverse=True,
                    return_counts=True,
                )
                columns = [
                    batch["row"][row_slice].take(doc_indices),
                    positions,
                    ngrams.view(np.int64),
                    in_doc_counts[pair_indices],
                ]
                yield pa.record_batch(columns, ["row", "place", "gram", "own"])

    return texts_df.select("row", "text").mapInArrow(
        explode_batches, "row long, place long, gram long, own long"
    )
