"""Exact search for the vectors with the greatest inner product, pruned by segment statistics.

A vector is cut into segments, and of each segment only mean and deviation are
kept.  With both scaled by the square root of the segment's length, these short
vectors are never farther apart than the vectors themselves, and their inner
product is never smaller.  So they bound what a candidate can score.  One segment
is looked at first, then two, four and so on; a candidate that cannot reach the
best scores found so far drops out, and only the rest is multiplied in full.

Candidates are dealt into tiles of bounded size.  Every query meets every tile once,
in blocks that stream past the tile, and each tile answers with its own best few.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Most candidates held by one task.
TILE_ROWS = 262_144

#: Queries and candidates compared at a time.
QUERY_BLOCK, CANDIDATE_BLOCK = 256, 8_192

#: Doubles hold all integers up to here exactly.
EXACT_DOUBLE = 2.0**53


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Mean and deviation of each segment of each row, scaled by the square root of the segment's length."""
    bounds = np.linspace(0, vectors.shape[1], segments + 1).astype(int)
    lengths = np.diff(bounds)
    means = np.add.reduceat(vectors, bounds[:-1], axis=1) / lengths
    spread = (vectors - np.repeat(means, lengths, axis=1)) ** 2
    deviations = np.sqrt(np.add.reduceat(spread, bounds[:-1], axis=1) / lengths)
    return np.concatenate([means, deviations], axis=1) * np.sqrt(np.tile(lengths, 2))


def resolutions(dimensions: int) -> list[int]:
    """Numbers of segments, coarse to fine: 1, 2, 4 ... as long as segments have two components."""
    return [1 << i for i in range(dimensions.bit_length()) if 2 << i <= dimensions]


class Tile:
    """Candidates of one task, with their statistics at every resolution."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.levels = resolutions(vectors.shape[1])

    def best(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query number, candidate id and score of the ``k`` best candidates of each query."""
        found = (np.empty(0, np.int64),) * 3
        if not len(self.ids) or not k:
            return found
        width = max(queries.shape[1], self.vectors.shape[1])
        queries = _widen(queries, width)
        floats = queries.astype(float)
        statistics = [segment_statistics(floats, s) for s in self.levels] if width == self.vectors.shape[1] else []
        norms = np.sqrt((floats**2).sum(axis=1))
        least = np.full(len(queries), -np.inf)  # what a candidate must reach for each query
        for begin in range(0, len(self.ids), CANDIDATE_BLOCK):
            ids, vectors = self.ids[begin : begin + CANDIDATE_BLOCK], _widen(self.vectors[begin : begin + CANDIDATE_BLOCK], width)
            values = vectors.astype(float)
            sizes = np.sqrt((values**2).sum(axis=1))
            for segments, of_queries in zip(self.levels, statistics):
                bound = of_queries @ segment_statistics(values, segments).T
                bound += 1e-9 * (1 + np.outer(norms, sizes))  # rounding must not drop anything
                left = (bound >= least[:, None]).any(axis=0)
                ids, vectors, values, sizes = ids[left], vectors[left], values[left], sizes[left]
            if not len(ids):
                continue
            if norms.max() * sizes.max() < EXACT_DOUBLE:
                scores = floats @ values.T
            else:
                scores = queries @ vectors.T
            q, c = np.nonzero((scores >= least[:, None]) & (query_ids[:, None] != ids))
            found = [np.concatenate(pair) for pair in zip(found, (q, ids[c], scores[q, c].astype(np.int64)))]
            order = np.lexsort((found[1], -found[2], found[0]))
            q = found[0][order]
            place = np.arange(len(q)) - np.searchsorted(q, q)
            found = tuple(column[order[place < k]] for column in found)
            full = q[place == k - 1]
            least[full] = found[2][np.searchsorted(found[0], full, "right") - 1]
        return found


def _widen(vectors: np.ndarray, width: int) -> np.ndarray:
    return np.pad(vectors, ((0, 0), (0, width - vectors.shape[1]))) if vectors.shape[1] < width else vectors


def _matrix(column: pa.Array) -> np.ndarray:
    """An Arrow column of integer lists as rows of a matrix; short lists end in zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy(zero_copy_only=False)
    width = int(lengths.max(initial=1)) or 1
    if (lengths == width).all():
        return values.reshape(len(column), width)
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = values
    return out


def _stack(parts: list[np.ndarray]) -> np.ndarray:
    width = max(p.shape[1] for p in parts)
    return np.concatenate([_widen(p, width) for p in parts])


def _search_tiles(k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, ids, vectors, tile = None, [], [], None
        for batch in batches:
            tiles, is_query = batch.column("tile").to_numpy(), batch.column("is_query").to_numpy(zero_copy_only=False)
            changes = np.flatnonzero((np.diff(tiles) != 0) | (np.diff(is_query.astype(int)) != 0)) + 1
            for begin, end in zip([0, *changes], [*changes, len(tiles)]):
                if begin == end:
                    continue
                if tiles[begin] != current:
                    current, ids, vectors, tile = tiles[begin], [], [], None
                part = batch.slice(begin, end - begin)
                part_ids, part_vectors = part.column("id").to_numpy(), _matrix(part.column("vector"))
                if not is_query[begin]:
                    ids.append(part_ids)
                    vectors.append(part_vectors)
                    continue
                if tile is None:
                    tile = Tile(np.concatenate(ids), _stack(vectors)) if ids else Tile(np.empty(0, np.int64), np.empty((0, 1), np.int64))
                    ids, vectors = [], []
                for first in range(0, len(part_ids), QUERY_BLOCK):
                    asked = part_ids[first : first + QUERY_BLOCK]
                    q, found, scores = tile.best(asked, part_vectors[first : first + QUERY_BLOCK], k)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(asked[q], pa.int64()), pa.array(found, pa.int64()), pa.array(scores, pa.int64())],
                        names=["query_id", "vec_id", "score"],
                    )

    return search


def quantised(vectors: DataFrame, id_col: str, vector_col: str, scale: float) -> DataFrame:
    """``id`` and ``vector``: every component times ``scale``, rounded down to an integer.

    Left out are rows without an id or a vector and those with a null or non-finite component.
    """
    x = F.transform(F.col(vector_col), lambda c: c.cast("double"))
    broken = F.exists(x, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == F.lit(float("inf"))))
    usable = vectors.select(F.col(id_col).alias("id"), F.when(~F.coalesce(broken, F.lit(True)), x).alias("x")).where(
        "id is not null and x is not null"
    )
    return usable.select("id", F.transform("x", lambda c: F.floor(c * F.lit(float(scale)))).alias("vector"))


def top_products(queries: DataFrame, candidates: DataFrame, k: int = 5, tile_rows: int = TILE_ROWS) -> DataFrame:
    """The ``k`` candidates with the greatest inner product with each query.

    Both tables have ``id`` (long) and ``vector`` (array of long), as
    :func:`quantised` makes them.  Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``; ties go to the smaller ``vec_id``.  Scores are
    exact as long as they fit 64 bits.  A candidate with the query's id is the
    query itself and left out.  Repeated candidates each count; of queries that
    share an id, the one with the smallest vector is asked.  Shorter vectors count
    as ending in zeros.  A query without candidates gives no rows.
    """
    spark = candidates.sparkSession
    # As many tiles as tasks can run at once, and more where a tile would grow beyond its bound.
    tiles = max(-(-candidates.count() // tile_rows), spark.sparkContext.defaultParallelism)
    placed = candidates.select(F.pmod(F.hash("id", F.lit(5)), F.lit(tiles)).alias("tile"), F.lit(False).alias("is_query"), "id", "vector")
    asked = queries.groupBy("id").agg(F.min("vector").alias("vector")).select(
        F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))).alias("tile"), F.lit(True).alias("is_query"), "id", "vector"
    )
    met = placed.unionByName(asked).repartition(tiles, "tile").sortWithinPartitions("tile", "is_query")
    found = met.mapInArrow(_search_tiles(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
