"""Exact Jaccard similarity self-join on word shingles, using token-combination prefix filtering.

Identical texts are deduplicated before the join. Each shingle's document frequency is counted over
the whole corpus, and texts with too many unique shingles to match anything are pruned. The remaining
texts emit a posting for each prefix signature (see `prefixes`). Texts that share a signature become
candidate pairs, which are verified against their full shingle sets.

A text's shingle set is its distinct n-grams of `width` words, after lowercasing A-Z and splitting on
ASCII whitespace. A text with fewer words has its whole word sequence as its only shingle. A null or
wordless text has no shingles and matches nothing. Texts are never truncated. Shingles are compared by
64-bit hash. Two texts share an edge if their intersection is at least `percent` per cent of their union.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bit_xor,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftrightunsigned,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from tillhouse.llm.counting import Block, Blocks
from tillhouse.llm.prefixes import (
    FREQUENCY_CLASS_LIMITS,
    min_required_overlap,
    prefix_signatures,
)
from tillhouse.llm.steps import (
    WORD_PATTERN,
    materialise_step,
    text_digest,
    unique_column_name,
    text_or_empty,
)
from tillhouse.llm.words import LOWERCASE_TABLE, Words
from tillhouse.operators.components import connected_components_from_edges
from tillhouse.operators.joins import join_dimension
from tillhouse.workspace import release

SHINGLE_SIZE = 5
SIMILARITY_THRESHOLD_PERCENT = 75

# While more than COMPARISONS_PER_POSTING comparisons remain per posting, compare each text with only a
# sample of those sharing its signature. The sample starts at INITIAL_CANDIDATES and is multiplied by
# PARTNER_GROWTH_FACTOR each round.
COMPARISONS_PER_POSTING = 4
INITIAL_CANDIDATES = 8
PARTNER_GROWTH_FACTOR = 16
# The comparisons for one signature are distributed across tasks in tiles of about TILE x TILE postings.
TILE = 1024

_SIGNATURES_PER_BATCH = 200_000


def find_jaccard_components(
    documents: DataFrame,
    width: int = SHINGLE_SIZE,
    percent: int = SIMILARITY_THRESHOLD_PERCENT,
    class_limits: Sequence[int] = FREQUENCY_CLASS_LIMITS,
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id` (smallest id in the connected component) for each row.

    The result is exact, but pairs already known to be connected are not verified, so the cost of a
    near-duplicate cluster is roughly linear in its size rather than quadratic.

    Rows with the same id are treated as separate documents. A row with a null id is matched like any
    other, but `component_id` is null only if the component has no non-null id. Empty input returns no rows.
    """
    index = _Index.of(documents, width, percent, class_limits)
    labelled = _assign_component_labels(index.texts(), index.groups())
    component_ids = labelled.groupBy("label").agg(
        F.min("first_id").alias("component_id")
    )
    joined = join_dimension(
        _compute_text_digests(documents),
        join_dimension(labelled, component_ids, "label"),
        "digest",
    )
    component_id = when(col("size") > 0, col("component_id")).otherwise(col("doc_id"))
    return joined.select(
        "doc_id", col("size").alias("n_shingles"), component_id.alias("component_id")
    )


def deduplicate_by_component(
    documents: DataFrame,
    width: int = SHINGLE_SIZE,
    percent: int = SIMILARITY_THRESHOLD_PERCENT,
    class_limits: Sequence[int] = FREQUENCY_CLASS_LIMITS,
) -> DataFrame:
    """Return one row per connected component, with all its columns, plus every row that has no words.

    The row with the smallest id is retained, with nulls sorting last. Ties are broken by the smallest
    hash, and exact duplicate rows are retained once.
    """
    index = _Index.of(documents, width, percent, class_limits)
    labelled = _assign_component_labels(index.texts(), index.groups()).filter(
        "size > 0"
    )
    sort_key = struct(col("first_id").isNull().alias("last"), "first_id", "digest")
    representatives = (
        labelled.groupBy("label")
        .agg(F.min(sort_key).alias("chosen"))
        .select("chosen.digest", "chosen.first_id")
    )

    digest_column = unique_column_name(documents, "digest")
    first_id_column = unique_column_name(documents, "first_id")
    keyed = documents.withColumn(digest_column, text_digest(text_or_empty()))
    matched = join_dimension(
        keyed,
        materialise_step(
            representatives.toDF(digest_column, first_id_column), "chosen"
        ),
        digest_column,
        "inner",
    )
    matched = matched.filter(col("doc_id").eqNullSafe(col(first_id_column))).drop(
        first_id_column
    )
    # Spark applies the window limit before the shuffle, so each task sends only one row per text.
    row_number = F.row_number().over(
        Window.partitionBy(digest_column).orderBy(xxhash64(to_json(struct("*"))))
    )
    deduplicated = (
        matched.withColumn(first_id_column, row_number)
        .filter(col(first_id_column) == 1)
        .drop(digest_column, first_id_column)
    )
    return deduplicated.unionByName(
        documents.filter(~text_or_empty().rlike(WORD_PATTERN))
    )


def find_jaccard_edges(
    documents: DataFrame,
    width: int = SHINGLE_SIZE,
    percent: int = SIMILARITY_THRESHOLD_PERCENT,
    class_limits: Sequence[int] = FREQUENCY_CLASS_LIMITS,
) -> tuple[DataFrame, DataFrame]:
    """Return all edges between distinct texts, and a mapping from each row to its text's representative.

    A text is represented by its smallest id. The edges have `left_id`, `right_id` (the larger),
    `n_common` and `similarity`; the mapping has `doc_id` and `representative_id`. A cluster of distinct
    near-duplicates has a quadratic number of edges, so use `find_jaccard_components` for deduplication.
    """
    index = _Index.of(documents, width, percent, class_limits)
    postings = materialise_step(
        index.unsettled(index.postings.withColumn("label", col("node"))), "postings"
    )
    edges = index.verified(index.pairs_across_labels(postings))
    texts = index.texts()
    for side in ("one", "other"):
        edges = join_dimension(
            edges,
            texts.select(col("node").alias(side), col("first_id").alias(f"{side}_id")),
            side,
        )
    sorted_ids = sort_array(array("one_id", "other_id"))
    members = join_dimension(_compute_text_digests(documents), texts, "digest")
    return (
        edges.select(
            sorted_ids[0].alias("left_id"),
            sorted_ids[1].alias("right_id"),
            "n_common",
            "similarity",
        ),
        members.select("doc_id", col("first_id").alias("representative_id")),
    )


@dataclass(frozen=True)
class _Index:
    """Inverted index from prefix signatures to distinct texts, each a `node` with a shingle set `size`."""

    sets: DataFrame
    postings: DataFrame
    percent: int

    @classmethod
    def of(
        cls, documents: DataFrame, width: int, percent: int, class_limits: Sequence[int]
    ) -> "_Index":
        if width < 1 or not 0 < percent <= 100:
            raise ValueError("width must be at least 1, and percent from 1 to 100")
        texts = documents.groupBy(text_or_empty().alias("text")).agg(
            F.min("doc_id").cast("long").alias("first_id")
        )
        key_columns = {
            "digest": text_digest(col("text")),
            "node": monotonically_increasing_id(),
        }
        blocks = Blocks.of(texts.withColumns(key_columns))
        counts = blocks.corpus_counts(partial(_count_shingles, width=width))
        shingle_sets = blocks.join_counts(
            counts,
            partial(_find_shared_shingles, width=width, percent=percent),
            "node long, digest binary, first_id long, size long, shingles array<long>, counts array<long>",
        )
        shingle_sets = materialise_step(shingle_sets, "sets")
        release(blocks.rows, counts)
        postings = (
            _filter_nonempty_sets(shingle_sets)
            .select("node", "size", "shingles", "counts")
            .mapInArrow(
                partial(
                    _generate_postings,
                    percent=percent,
                    class_limits=tuple(class_limits),
                ),
                "signature long, reach long, node long, size long",
            )
        )
        return cls(shingle_sets, materialise_step(postings, "postings"), percent)

    def texts(self) -> DataFrame:
        return self.sets.select("node", "digest", "first_id", "size")

    def groups(self) -> DataFrame:
        """Return `node` and `group_id` (its connected component) for each text that has an edge.

        Each signature's texts are first compared with one pivot: the text with the highest relative
        overlap bound (`reach`), and therefore the most central. This finds nearly all connections.
        Signatures that still span several components are then compared exhaustively across them. If
        that would be expensive, growing samples of candidates are tried first, for as long as they find
        edges, and the remaining postings are pruned to texts that overlap enough with other components.
        """
        postings, sample_size = self.postings, INITIAL_CANDIDATES
        groups = connected_components_from_edges(
            self.verified(self.pairs_with_pivots()), "one", "other"
        )

        def find_unresolved(labelled: DataFrame) -> tuple[DataFrame, bool, int]:
            """Return the unresolved postings, whether comparing them is expensive, and the maximum per signature."""
            unresolved = materialise_step(self.unsettled(labelled), "postings")
            release(postings)
            excess_comparisons = F.sum(
                when(col("outsider"), col("posted")).otherwise(0)
                - COMPARISONS_PER_POSTING
            )
            return (
                unresolved,
                *unresolved.agg(excess_comparisons > 0, F.max("posted")).first(),
            )

        while True:
            postings, is_expensive, max_postings = find_unresolved(
                _assign_component_labels(postings.drop("label"), groups)
            )
            if is_expensive and sample_size != INITIAL_CANDIDATES:
                postings, is_expensive, max_postings = find_unresolved(
                    self.narrowed(postings)
                )
            if not max_postings:
                return groups
            is_final_round = not is_expensive or sample_size >= max_postings
            pairs = self.pairs_across_labels(
                postings, None if is_final_round else sample_size
            )
            edges = materialise_step(
                self.verified(pairs).select("one", "other"), "links"
            )
            if edges.isEmpty():
                sample_size = max_postings
            else:
                groups = connected_components_from_edges(
                    edges.union(groups), "one", "other"
                )
                sample_size = sample_size * PARTNER_GROWTH_FACTOR
            if is_final_round:
                return groups

    def narrowed(self, postings: DataFrame) -> DataFrame:
        """Prune the postings to those needed for cross-component edges, and tighten their `reach`.

        Such an edge depends on a text's *foreign* shingles, those that also occur in another component,
        so their count bounds the overlap. Among a component's texts with the same foreign shingles, the
        smallest matches whenever any of them does, so it represents them all. Comparing two clusters,
        such as two versions of a page, then costs the sum of their sizes rather than the product.
        """
        members = _filter_nonempty_sets(self.sets).join(
            postings.select("node", "label").distinct(), "node"
        )
        node_shingles = members.select(
            "node", "label", "size", explode("shingles").alias("shingle")
        )
        shared_shingles = (
            node_shingles.groupBy("shingle")
            .agg((F.min("label") < F.max("label")).alias("crosses"))
            .filter("crosses")
        )
        foreign_sets = join_dimension(
            node_shingles,
            materialise_step(shared_shingles, "crossing"),
            "shingle",
            "left_semi",
        ).groupBy("node", "label", "size")
        foreign_sets = foreign_sets.agg(
            count("*").alias("foreign"), bit_xor("shingle").alias("which")
        )
        representatives = foreign_sets.groupBy("label", "foreign", "which").agg(
            F.min(struct("size", "node")).alias("first")
        )
        pruned = join_dimension(
            postings,
            materialise_step(representatives.select("first.node", "foreign"), "needed"),
            "node",
            "inner",
        )
        return pruned.withColumn("reach", least("reach", "foreign"))

    def indexed(self) -> Column:
        """Return whether a posting is in the shorter index prefix, which applies to the smaller set of a pair."""
        return col("reach") * (100 + self.percent) >= 2 * self.percent * col("size")

    def pairs_with_pivots(self) -> DataFrame:
        pivot = F.max(
            struct((col("reach") / col("size")).alias("share"), "node", "size", "reach")
        )
        pivots = (
            self.postings.filter(self.indexed())
            .groupBy("signature")
            .agg(pivot.alias("partner"))
        )
        return self._within_reach(
            join_dimension(self.postings, pivots, "signature", "inner")
        )

    def pairs_across_labels(
        self, postings: DataFrame, sample_size: int | None = None
    ) -> DataFrame:
        """Pair each `outsider` with all postings of other labels, or with about `sample_size` of them.

        At least one posting of each pair must be in the index prefix.
        """

        def assign_tiles(
            df: DataFrame, hashed_axis: str, replicated_axis: str
        ) -> DataFrame:
            tile_counts = {name: ceil(size / TILE) for name, size in axis_sizes.items()}
            df = df.withColumn(
                hashed_axis, pmod(xxhash64("node"), tile_counts[hashed_axis])
            )
            return df.withColumn(
                replicated_axis,
                explode(sequence(lit(0), tile_counts[replicated_axis] - 1)),
            )

        def join_candidates(probe_side: DataFrame, index_side: DataFrame) -> DataFrame:
            partner = struct("node", "size", "reach", "label").alias("partner")
            join_keys = ["signature", *axis_sizes]
            candidates = probe_side.join(
                index_side.filter(self.indexed()).select(*join_keys, partner), join_keys
            )
            return self._within_reach(
                candidates.filter(col("label") != col("partner.label"))
            )

        axis_sizes = {
            "across": col("outsiders"),
            "down": least("posted", lit(sample_size)),
        }
        uniform_hash = shiftrightunsigned(xxhash64("node"), 11) / 2.0**53
        partner_postings = (
            postings
            if sample_size is None
            else postings.filter(uniform_hash * col("posted") < sample_size)
        )
        minority_postings = assign_tiles(postings.filter("outsider"), "across", "down")
        partner_postings = assign_tiles(partner_postings, "down", "across")
        return join_candidates(partner_postings, minority_postings).union(
            join_candidates(minority_postings, partner_postings.filter("not outsider"))
        )

    def _within_reach(self, candidates: DataFrame) -> DataFrame:
        max_overlap = least("reach", "partner.reach")
        total_size = col("size") + col("partner.size")
        can_match = (col("node") != col("partner.node")) & self._suffices(
            max_overlap, total_size
        )
        endpoints = [
            least("node", "partner.node").alias("one"),
            greatest("node", "partner.node").alias("other"),
        ]
        return candidates.filter(can_match).select(*endpoints)

    def _suffices(self, overlap: Column, total_size: Column) -> Column:
        return overlap * 100 >= self.percent * (total_size - overlap)

    def unsettled(self, labelled: DataFrame) -> DataFrame:
        """Return the postings of signatures with several labels; `outsider` flags all but the most common label."""
        labelled = labelled.select("signature", "reach", "node", "size", "label")
        label_stats = labelled.groupBy("signature", "label").agg(
            count("*").alias("posted"), bool_or(self.indexed()).alias("indexed")
        )
        signature_stats = label_stats.groupBy("signature").agg(
            max_by("label", "posted").alias("largest"),
            F.sum("posted").alias("posted"),
            (F.sum(label_stats["posted"]) - F.max(label_stats["posted"])).alias(
                "outsiders"
            ),
            ((count("*") > 1) & bool_or("indexed")).alias("open"),
        )
        joined = join_dimension(
            labelled, signature_stats.filter("open").drop("open"), "signature", "inner"
        )
        return joined.withColumn("outsider", col("label") != col("largest"))

    def verified(self, pairs: DataFrame) -> DataFrame:
        """Return the candidate pairs that meet the threshold, with `n_common` and `similarity`."""
        pairs = pairs.distinct()
        for side in ("one", "other"):
            shingle_sets = _filter_nonempty_sets(self.sets).select(
                col("node").alias(side), struct("size", "shingles").alias(f"{side}_set")
            )
            pairs = join_dimension(pairs, shingle_sets, side, "inner")
        overlap = F.size(
            array_intersect("one_set.shingles", "other_set.shingles")
        ).cast("long")
        total_size = col("one_set.size") + col("other_set.size")
        # Wrapping the intersection in explode() stops Spark from recomputing it at every reference.
        with_overlap = pairs.select(
            "one",
            "other",
            total_size.alias("sizes"),
            explode(array(overlap)).alias("n_common"),
        )
        overlap = col("n_common")
        total_size = col("sizes")
        return with_overlap.filter(self._suffices(overlap, total_size)).withColumn(
            "similarity", overlap / (total_size - overlap)
        )


def _compute_text_digests(documents: DataFrame) -> DataFrame:
    return documents.select(
        col("doc_id").cast("long").alias("doc_id"),
        text_digest(text_or_empty()).alias("digest"),
    )


def _filter_nonempty_sets(shingle_sets: DataFrame) -> DataFrame:
    return shingle_sets.filter(F.size("shingles") > 0)


def _assign_component_labels(nodes: DataFrame, groups: DataFrame) -> DataFrame:
    return (
        join_dimension(nodes, groups, "node")
        .withColumn("label", coalesce("group_id", "node"))
        .drop("group_id")
    )


def _build_shingle_sets(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct shingle hashes, and the text index and hash index of each set member, ordered by text."""
    words = Words.of(texts, LOWERCASE_TABLE)
    shingles, text_indices = [], []
    for length, ngrams in enumerate(words.ngram_hashes(width), 1):
        if length < width:
            short_texts = np.flatnonzero(words.counts == length)
            shingles.append(ngrams[words.bounds[short_texts + 1] - 1])
            text_indices.append(short_texts)
    is_full_width = words.places() >= width - 1
    hashes, hash_indices = np.unique(
        np.concatenate([*shingles, ngrams[is_full_width]]), return_inverse=True
    )
    packed_pairs = np.sort(
        np.concatenate([*text_indices, words.owners()[is_full_width]]) << 32
        | hash_indices
    )
    packed_pairs = packed_pairs[np.diff(packed_pairs, prepend=-1) > 0]
    return hashes, packed_pairs >> 32, packed_pairs & 0xFFFFFFFF


def _count_shingles(block: Block, width: int) -> tuple[np.ndarray, np.ndarray]:
    hashes, _, hash_indices = _build_shingle_sets(block["text"], width)
    return hashes, np.bincount(hash_indices)


def _find_shared_shingles(
    block: Block, counts_in: Callable[[int], np.ndarray], width: int, percent: int
) -> pa.Table:
    """Return each text's set size and the shingles it shares with other texts, if there are enough for a match."""
    hashes, text_indices, hash_indices = _build_shingle_sets(block["text"], width)
    counts = counts_in(0)[hash_indices]
    text_count = len(block["text"])
    sizes = np.bincount(text_indices, minlength=text_count)
    shared_counts = np.bincount(text_indices[counts > 1], minlength=text_count)
    can_match = shared_counts >= min_required_overlap(sizes, percent)
    keep_mask = (counts > 1) & can_match[text_indices]
    offsets = pa.array(np.append(0, np.cumsum(shared_counts * can_match)), pa.int32())
    list_columns = {
        "shingles": hashes[hash_indices[keep_mask]].view(np.int64),
        "counts": counts[keep_mask],
    }
    return pa.table(
        {name: block[name] for name in ("node", "digest", "first_id")}
        | {"size": sizes}
        | {
            name: pa.ListArray.from_arrays(offsets, values)
            for name, values in list_columns.items()
        }
    )


def _generate_postings(
    batches: Iterator[pa.RecordBatch], percent: int, class_limits: Sequence[int]
) -> Iterator[pa.RecordBatch]:
    def build_batch(chunks: list) -> pa.RecordBatch:
        return pa.record_batch(
            [np.concatenate(column) for column in zip(*chunks)], column_names
        )

    column_names = ["signature", "reach", "node", "size"]
    buffer = []
    buffered_rows = 0
    for batch in batches:
        for node, size, shingles, counts in zip(*batch.columns):
            shingles = shingles.values.to_numpy().view(np.uint64)
            counts = counts.values.to_numpy()
            signatures, overlap_bounds = prefix_signatures(
                shingles, counts, size.as_py(), percent, class_limits
            )
            constant_columns = [
                np.full(len(signatures), value.as_py()) for value in (node, size)
            ]
            buffer.append(
                [signatures.view(np.int64), overlap_bounds, *constant_columns]
            )
            buffered_rows += len(signatures)
            if buffered_rows >= _SIGNATURES_PER_BATCH:
                yield build_batch(buffer)
                buffer, buffered_rows = [], 0
    if buffer:
        yield build_batch(buffer)
