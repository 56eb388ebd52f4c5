"""Score documents with a stupid-backoff n-gram model (Brants et al., 2007), implemented with joins.

The counts for each order are hash-partitioned and joined to the documents' exploded n-grams during
aggregation (see `counting`), then word scores are summed per document. Nothing is pruned, collected
or broadcast. To persist corpus counts and score against them later, see `count_tables`.
"""

from collections.abc import Callable
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide

from tillhouse.llm.counting import Block, Blocks
from tillhouse.llm.words import LOWERCASE_TABLE, Words

NGRAM_ORDER = 3
BACKOFF_FACTOR = 0.4


def score_documents(
    documents_df: DataFrame,
    corpus_df: DataFrame | None = None,
    order: int = NGRAM_ORDER,
    backoff: float = BACKOFF_FACTOR,
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_backed_off`, `log10_score` and `perplexity` for each document.

    A word's score is count(context, word) / count(context) for the longest context, up to `order` - 1
    words, that precedes it in the corpus, multiplied by `backoff` for each word dropped from the
    context. With no context, the score is its unigram relative frequency; an out-of-vocabulary word
    has a count of 1. Text is split on ASCII whitespace, A-Z is lowercased, and words are compared by
    64-bit hash.

    Counts come from all texts in `corpus_df`. By default they come from `documents_df`, excluding the
    row being scored (leave-one-out), which would otherwise match every one of its own n-grams.

    A null or empty text has zero words, a score of 0 and null perplexity. Texts are never truncated.
    Duplicate rows are each counted and returned, and null IDs are preserved. Empty input returns
    no rows.
    """
    if order < 1 or not 0 < backoff <= 1:
        raise ValueError("order must be at least 1, and backoff above 0 and at most 1")
    texts_df = _select_with_role_flags(
        documents_df, col("doc_id"), scored=True, counted=corpus_df is None
    )
    if corpus_df is not None:
        texts_df = texts_df.unionByName(
            _select_with_role_flags(corpus_df, lit(None), scored=False, counted=True)
        )
    blocks = Blocks.of(texts_df)
    corpus_words = (
        blocks.texts("n_words", "counted")
        .filter("counted")
        .agg(F.sum("n_words"))
        .first()[0]
        or 0
    )

    count_dfs = [
        blocks.corpus_counts(partial(_count_block_ngrams, n=n), table=n)
        for n in range(1, order + 1)
    ]
    scores_df = blocks.join_counts(
        reduce(DataFrame.unionByName, count_dfs),
        partial(_score_block, order=order, backoff=backoff, corpus_words=corpus_words),
        "doc_id long, n_words long, n_backed_off long, log10_score double",
    )
    return scores_df.withColumn(
        "perplexity", F.pow(10, -try_divide("log10_score", "n_words"))
    )


def _select_with_role_flags(
    df: DataFrame, doc_id, scored: bool, counted: bool
) -> DataFrame:
    role_flags = [lit(scored).alias("scored"), lit(counted).alias("counted")]
    return df.select(doc_id.cast("long").alias("doc_id"), "text", *role_flags)


def _count_block_ngrams(block: Block, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the block's distinct n-gram hashes and their counts across texts flagged as `counted`."""
    words = Words.of(block["text"], LOWERCASE_TABLE)
    *_, ngrams = words.ngram_hashes(n)
    is_complete = words.places() >= n - 1
    hashes, ngram_indices = np.unique(ngrams[is_complete], return_inverse=True)
    is_counted = np.repeat(
        block["counted"].to_numpy(zero_copy_only=False), words.counts
    )[is_complete]
    return hashes, np.bincount(ngram_indices[is_counted], minlength=len(hashes))


def _score_block(
    block: Block,
    counts_in: Callable[[int], np.ndarray],
    order: int,
    backoff: float,
    corpus_words: int,
) -> pa.Table:
    words = Words.of(block["text"], LOWERCASE_TABLE)
    doc_indices = words.owners()
    positions = words.places()
    is_counted = block["counted"].to_numpy(zero_copy_only=False)

    def get_leave_one_out_counts(ngrams: np.ndarray, n: int) -> np.ndarray:
        """Return the corpus count of the n-gram ending at each word, excluding the word's own document."""
        is_complete = positions >= n - 1
        _, ngram_indices = np.unique(ngrams[is_complete], return_inverse=True)
        _, pair_indices, in_doc_counts = np.unique(
            doc_indices[is_complete] << 32 | ngram_indices,
            return_inverse=True,
            return_counts=True,
        )
        counts = np.zeros(len(ngrams), np.int64)
        counts[is_complete] = (
            counts_in(n)[ngram_indices]
            - in_doc_counts[pair_indices] * is_counted[doc_indices[is_complete]]
        )
        return counts

    counts_by_order = (
        get_leave_one_out_counts(ngrams, n)
        for n, ngrams in enumerate(words.ngram_hashes(order), 1)
    )
    lower_order_counts = next(counts_by_order)
    scores = (
        np.maximum(lower_order_counts, 1)
        / np.maximum(corpus_words - words.counts * is_counted, 1)[doc_indices]
    )
    backed_off = np.zeros(len(scores), bool)
    for context_length, counts in enumerate(counts_by_order, 1):
        is_unseen = (positions >= context_length) & (counts == 0)
        scores[is_unseen] *= backoff
        np.divide(counts, np.roll(lower_order_counts, 1), out=scores, where=counts > 0)
        backed_off |= is_unseen
        lower_order_counts = counts

    num_docs = len(words.counts)
    result = {
        "doc_id": block["doc_id"],
        "n_words": words.counts,
        "n_backed_off": np.bincount(doc_indices[backed_off], minlength=num_docs),
        "log10_score": np.bincount(doc_indices, np.log10(scores), num_docs).astype(
            np.float64
        ),
    }
    return pa.table(result).filter(block["scored"])
