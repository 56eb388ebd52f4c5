"""Inner-product nearest neighbour search using query-aware LSH with collision counting (Huang et al., 2015).

The vectors are partitioned into blocks, and each block is indexed as one sorted array per random
projection. A vector collides with a query in a projection if it falls in a window centred on the
query. The windows widen with the search radius, which rehashes the block without rebuilding the index.
Vectors that reach the collision threshold are scored exactly, until the k-th best is within the radius.

Inner-product search is reduced to distance search by scaling a block into the unit ball and lifting it
onto the unit sphere with one extra dimension (Neyshabur and Srebro, 2015). No training is needed, and
every vector is indexed. Each block has a bounded size and is shuffled and indexed once; queries are
streamed against it in groups.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from tillhouse.llm.steps import materialise_step

NUM_NEIGHBOURS = 20
VECTORS_PER_BLOCK = 16384
QUERIES_PER_GROUP = 1024

_PILOT_QUERIES = 8
_PILOT_FRACTION = 0.98
# Count collisions for this many projections at a time, so that their cells stay in the CPU cache.
_BAND = 15
_NEIGHBOURS_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]
)


@dataclass(frozen=True)
class LshConfig:
    """Parameters for query-aware LSH.

    A window extends `half_width` times the search radius to each side of the query. The radius starts
    at `first_radius` and grows by a factor of `growth`. A vector within the radius is missed with
    probability at most `miss_rate`.
    """

    projections: int = 255
    half_width: float = 1.4
    first_radius: float = 0.25
    growth: float = 1.05
    miss_rate: float = 0.12
    seed: int = 0

    def collision_threshold(self) -> int:
        """Return the highest collision threshold that satisfies `miss_rate`; collision counts are binomial."""
        trials = self.projections
        probability = math.erf(self.half_width / math.sqrt(2))
        pmf = [
            math.comb(trials, hits)
            * probability**hits
            * (1 - probability) ** (trials - hits)
            for hits in range(trials)
        ]
        return int(np.searchsorted(np.cumsum(pmf), self.miss_rate, "right"))


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = NUM_NEIGHBOURS,
    config: LshConfig = LshConfig(),
    block_vectors: int = VECTORS_PER_BLOCK,
    group_queries: int = QUERIES_PER_GROUP,
) -> DataFrame:
    """Return up to `k` approximate nearest neighbours per query: `query_id`, `rank`, `vec_id`, `score`.

    Both inputs need `vec_id` and `embedding`. The score is the exact inner product in double
    precision; the highest has rank 1, and ties go to the smaller id. A query never matches its own
    id, and only matches vectors of the same dimension. Rows with a null id are ignored, as are vectors
    that are null, empty or zero or have a null or non-finite component. Duplicate ids are returned
    once, with their best score. If either input is empty, so is the result.
    """
    if min(k, block_vectors, group_queries) < 1 or config.growth <= 1:
        raise ValueError("k and the sizes must be at least 1, and the radius must grow")
    vectors = _prepare_vectors(vectors)
    queries = _prepare_vectors(queries)
    num_blocks = vectors.count() // block_vectors + 1
    blocked_vectors = vectors.withColumn(
        "block", pmod(xxhash64("vec_id", "embedding"), lit(num_blocks)).cast("int")
    )
    replicated_queries = queries.withColumn(
        "block", explode(sequence(lit(0), lit(num_blocks - 1)))
    )
    combined_df = blocked_vectors.withColumn("asks", lit(0)).union(
        replicated_queries.withColumn("asks", lit(1))
    )
    keys = ("block", "dimensions", "asks")

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        indexes = {}
        for (block, dimensions, is_query), chunks in groupby(
            _chunk_by_key(batches, keys, group_queries), lambda chunk: chunk[0]
        ):
            tables = (table for _, table in chunks)
            if not is_query:
                indexes = {
                    (block, dimensions): _BlockIndex(
                        pa.concat_tables(tables), k, config
                    )
                }
            elif (block, dimensions) in indexes:
                yield from map(indexes[block, dimensions].run, tables)

    sorted_df = combined_df.repartitionById(num_blocks, "block").sortWithinPartitions(
        *keys, "vec_id"
    )
    candidates_df = sorted_df.mapInArrow(
        search_partition, "query_id long, vec_id long, score double"
    )
    best_scores_df = candidates_df.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return best_scores_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= k)


def _prepare_vectors(df: DataFrame) -> DataFrame:
    def is_finite(value: Column) -> Column:
        return coalesce(F.abs(value) < math.inf, lit(False))

    is_valid = forall("embedding", is_finite) & exists(
        "embedding", lambda value: value != 0
    )
    df = df.filter(is_valid & col("vec_id").isNotNull())
    df = df.select(col("vec_id").cast("long").alias("vec_id"), "embedding").distinct()
    return materialise_step(df.withColumn("dimensions", size("embedding")), "vectors")


def _chunk_by_key(
    batches: Iterator[pa.RecordBatch], keys: tuple[str, ...], max_rows: int
) -> Iterator[tuple[list, pa.Table]]:
    """Yield (key, chunk) pairs, each with up to `max_rows` consecutive rows that share the same integer `keys`."""
    for batch in batches:
        key_values = np.column_stack([batch[key].to_numpy() for key in keys])
        is_chunk_start = np.diff(key_values, axis=0, prepend=-1).any(axis=1)
        is_chunk_start[::max_rows] = True
        for start, end in pairwise([*np.flatnonzero(is_chunk_start), len(batch)]):
            yield key_values[start].tolist(), pa.table(batch[start:end])


def _to_sorted_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids in ascending order and the corresponding matrix of vectors."""
    table = table.sort_by("vec_id")
    values = table["embedding"].combine_chunks().flatten().to_numpy().astype(np.float64)
    return table["vec_id"].to_numpy(), values.reshape(len(table), -1)


def _scale_to_unit_ball(vectors: np.ndarray, axis: int | None) -> np.ndarray:
    """Normalise each vector (`axis=1`), or scale all by one factor so that the largest norm is 1 (`axis=None`)."""
    vectors = vectors / np.abs(vectors).max(axis=axis, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True).max(
        axis=axis, keepdims=True
    )


class _Index:
    """Projection index for one block.

    For each projection, stores the sorted values and each vector's cell, one of 256 quantile buckets.
    """

    def __init__(self, vectors: np.ndarray, config: LshConfig):
        points = _scale_to_unit_ball(vectors, axis=None)
        extra_coordinate = np.sqrt(np.maximum(1 - (points**2).sum(axis=1), 0))
        directions = np.random.default_rng(config.seed).normal(
            size=(config.projections, vectors.shape[1] + 1)
        )
        self.directions = directions[:, :-1]
        self.points = points.astype(np.float32)
        projected = self.directions @ points.T + np.outer(
            directions[:, -1], extra_coordinate
        )
        order = np.argsort(projected, axis=1)
        self.sorted = np.take_along_axis(projected, order, axis=1)
        self.cells = np.empty(order.shape, np.uint8)
        np.put_along_axis(
            self.cells, order, self._cell(np.arange(len(vectors))), axis=1
        )

    def _cell(self, ranks: np.ndarray) -> np.ndarray:
        num_vectors = self.sorted.shape[1]
        return (np.clip(ranks, 0, num_vectors - 1) * 256 // num_vectors).astype(
            np.uint8
        )

    def windows(
        self, queries: np.ndarray, half_widths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """For each query and projection, return the window's first cell and the number of further cells it spans."""
        projections = list(zip(self.sorted, self.directions @ queries.T))
        start = np.stack(
            [
                np.searchsorted(values, centres - half_widths)
                for values, centres in projections
            ],
            1,
        )
        end = np.stack(
            [
                np.searchsorted(values, centres + half_widths, "right")
                for values, centres in projections
            ],
            1,
        )
        return self._cell(start), self._cell(np.maximum(end - 1, start)) - self._cell(
            start
        )

    def collisions(self, first_cell: np.ndarray, width: np.ndarray) -> np.ndarray:
        """Count how many of each query's windows contain each vector.

        Relies on unsigned underflow: the offset of a cell before the window wraps to a large value.
        """
        counts = np.zeros(
            (len(first_cell), self.cells.shape[1]), np.min_scalar_type(len(self.cells))
        )
        for band in (
            slice(start, start + _BAND) for start in range(0, len(self.cells), _BAND)
        ):
            in_window = np.empty_like(self.cells[band])
            for query_counts, query_first_cell, query_width in zip(
                counts, first_cell[:, band, None], width[:, band, None]
            ):
                np.subtract(self.cells[band], query_first_cell, out=in_window)
                np.less_equal(in_window, query_width, out=in_window.view(bool))
                query_counts += in_window.sum(axis=0, dtype=np.uint8)
        return counts


class _BlockIndex:
    """Search index for one block, reused across query groups.

    `verified` counts the candidates that reached the collision threshold at each query's final radius.
    """

    def __init__(self, block: pa.Table, k: int, config: LshConfig):
        self.ids, self.vectors = _to_sorted_matrix(block)
        self.index = _Index(self.vectors, config)
        self.k = k
        self.hashing = config
        self.threshold = config.collision_threshold()
        # Extra candidates beyond k, to allow for dropping duplicate ids and the query's own id.
        self.spare = len(self.ids) - len(np.unique(self.ids)) + 1
        self.usual_radius, self.verified = None, 0

    def run(self, query_group: pa.Table) -> pa.RecordBatch:
        self.query_ids, self.queries = _to_sorted_matrix(query_group)
        self.units, self.found = _scale_to_unit_ball(self.queries, axis=1), []
        remaining = np.arange(len(self.queries))
        # A few pilot queries start at the smallest radius; the rest start just below their median final radius.
        if self.usual_radius is None:
            pilots, remaining = np.split(remaining, [_PILOT_QUERIES])
            self.usual_radius = min(
                np.median(self._settle(pilots, self.hashing.first_radius)), 2
            )
        self._settle(
            remaining,
            max(_PILOT_FRACTION * self.usual_radius, self.hashing.first_radius),
        )
        return pa.record_batch(
            [np.concatenate(column) for column in zip(*self.found)],
            schema=_NEIGHBOURS_SCHEMA,
        )

    def _settle(self, query_indices: np.ndarray, initial_radius: float) -> np.ndarray:
        """Expand each query's search radius until its neighbours are found, and return the final radii."""
        radii = np.full(len(query_indices), initial_radius)
        active = np.arange(len(query_indices))
        while len(active):
            windows = self.index.windows(
                self.units[query_indices[active]],
                self.hashing.half_width * radii[active],
            )
            unfinished = []
            for i, collisions in zip(active, self.index.collisions(*windows)):
                candidates = np.flatnonzero(collisions >= self.threshold)
                rows, scores, kth_distance = self._verify(candidates, query_indices[i])
                if kth_distance <= radii[i] or len(candidates) == len(self.ids):
                    self.verified += len(candidates)
                    self.found.append(
                        (
                            np.full(len(rows), self.query_ids[query_indices[i]]),
                            self.ids[rows],
                            scores,
                        )
                    )
                else:
                    radii[i] = min(radii[i] * self.hashing.growth, kth_distance)
                    unfinished.append(i)
            active = np.array(unfinished, int)
        return radii

    def _verify(
        self, rows: np.ndarray, query_index: int
    ) -> tuple[np.ndarray, np.ndarray, float]:
        """Return the top k rows with distinct ids, their exact scores, and the distance to the k-th."""
        unit_query = self.units[query_index]
        shortlist_size = self.k + self.spare
        if len(rows) > shortlist_size:
            # Prune most candidates in single precision, with a margin for rounding error.
            approx_scores = self.index.points.take(rows, axis=0) @ unit_query.astype(
                np.float32
            )
            rows = rows[
                approx_scores
                >= np.partition(approx_scores, -shortlist_size)[-shortlist_size]
                - (len(unit_query) + 2) * 2.0**-22
            ]
        rows = rows[self.ids[rows] != self.query_ids[query_index]]
        scores = np.cumsum(self.vectors[rows] * self.queries[query_index], axis=1)[
            :, -1
        ]
        best = np.argsort(-scores, kind="stable")
        best = best[
            np.sort(np.unique(self.ids[rows[best]], return_index=True)[1])[: self.k]
        ]
        if len(best) < self.k:
            return rows[best], scores[best], math.inf
        return (
            rows[best],
            scores[best],
            math.sqrt(max(2 - 2 * self.index.points[rows[best[-1]]] @ unit_query, 0)),
        )
