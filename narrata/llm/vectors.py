"""Exact inner-product search with a ball tree in every shard."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from narrata.llm.storage import written

LEAF_ROWS = 64
#: Vectors of one tree, and so the most that a task holds at once.
SHARD_ROWS = 16_384
#: Queries that a shard answers at once.
QUERY_BLOCK = 4_096
#: Vectors scored beforehand, so that every shard starts with a lower bound.
PILOT_ROWS = 1_024
NO_SCORE = -(2.0**62)


def integer_components(embedding: Column, scale: int) -> Column:
    """Each component as floor(scale * x); null if any is null, infinite or not a number."""
    x = embedding.cast("array<double>")
    good = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))))
    return F.when(good, F.transform(x, lambda v: F.floor(v * scale)))


class BallTree:
    """Balls around halves of the rows, halved again down to leaves."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray):
        self.ids, self.rows = ids, rows
        self.root = self._node(np.arange(len(ids)))

    def _node(self, at: np.ndarray) -> tuple:
        x = self.rows[at]
        centre = x.mean(axis=0)
        far = np.sqrt(((x - centre) ** 2).sum(axis=1))
        if len(at) <= LEAF_ROWS:
            parts = None
        else:
            one = x[far.argmax()]
            other = x[((x - one) ** 2).sum(axis=1).argmax()]
            order = np.argsort(x @ (one - other), kind="stable")  # equal rows are halved too
            parts = self._node(at[order[: len(at) // 2]]), self._node(at[order[len(at) // 2 :]])
        return centre, far.max(), self.ids[at].min(), at, parts

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int, floor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of each query's ``k`` best rows besides itself, best first.

        ``floor`` holds, for each query, a score that at least ``k`` rows
        anywhere reach; rows below it are left out.
        """
        self.query_ids, self.queries, self.floor = query_ids, queries, floor
        self.norms = np.sqrt((queries**2).sum(axis=1))
        self.scores = np.full((len(queries), k), NO_SCORE)
        self.found = np.full((len(queries), k), np.iinfo(np.int64).max)
        self._visit(self.root, np.arange(len(queries)))
        return self.scores, self.found

    def _bound(self, node: tuple, q: np.ndarray) -> np.ndarray:
        """The highest score that a row in the ball can have; scores are whole numbers."""
        return np.floor(self.queries[q] @ node[0] + self.norms[q] * node[1] + 1e-3)

    def _visit(self, node: tuple, q: np.ndarray) -> None:
        bound, worst = self._bound(node, q), self.scores[q, -1]
        q = q[(bound >= self.floor[q]) & ((bound > worst) | ((bound == worst) & (node[2] < self.found[q, -1])))]
        if not len(q):
            return
        if node[4] is None:
            return self._leaf(node[3], q)
        one, other = node[4]
        first = self._bound(one, q) >= self._bound(other, q)
        # Each query enters the child with the higher bound first.
        self._visit(one, q[first])
        self._visit(other, q)
        self._visit(one, q[~first])

    def _leaf(self, at: np.ndarray, q: np.ndarray) -> None:
        k = self.scores.shape[1]
        ids = np.broadcast_to(self.ids[at], (len(q), len(at)))
        scores = self.queries[q] @ self.rows[at].T
        scores = np.where(ids == self.query_ids[q, None], NO_SCORE, scores)
        scores, ids = np.hstack([self.scores[q], scores]), np.hstack([self.found[q], ids])
        best = np.lexsort((ids, -scores), axis=-1)[:, :k]
        self.scores[q], self.found[q] = np.take_along_axis(scores, best, 1), np.take_along_axis(ids, best, 1)


def _shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    held: list[pd.DataFrame] = []
    for batch in batches:
        for at in range(0, len(batch), SHARD_ROWS):
            held.append(batch.iloc[at : at + SHARD_ROWS])
            if sum(map(len, held)) >= SHARD_ROWS:
                yield pd.concat(held)
                held = []
    if held:
        yield pd.concat(held)


def top_k(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` best rows for every query.

    ``vectors`` has ``vec_id`` and ``embedding``; queries are its rows where
    ``is_query`` holds, candidates all rows but the query's own. The score is
    the inner product of the components as whole numbers, floor(scale * x);
    ties go to the smaller vec_id. Rows without a vec_id, with a null vector or
    one with null or non-finite components take no part, nor do vectors of
    another length than the query's. Repeated candidates count each; a vec_id
    asks once however often it occurs, with the smallest of its vectors. Other
    columns are ignored; an empty table gives an empty result.

    Every shard builds its tree once and reads the queries from storage, block
    by block. Each query comes with a score that some ``k`` rows are known to
    reach, which rises as a task goes through its shards.
    """
    spark = vectors.sparkSession
    rows = written(
        vectors.select("vec_id", integer_components(F.col("embedding"), scale).alias("v"), is_query.alias("is_query"))
        .where("vec_id is not null and v is not null")
    )
    total = rows.count()
    pilot = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PILOT_ROWS).select("vec_id", "v").toPandas()
    asked = rows.where("is_query").groupBy("vec_id").agg(F.min("v").alias("v"))
    queries = written(asked.mapInPandas(lambda q: _with_floor(q, pilot, k), "vec_id long, v array<double>, floor double"))
    shards = max(spark.sparkContext.defaultParallelism, total // SHARD_ROWS + 1)
    spread = rows.select("vec_id", "v").repartition(min(shards, max(1, total // 512)), "vec_id")
    files = queries.inputFiles()
    best = spread.mapInPandas(lambda batches: _search(batches, files, k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _by_length(rows: pd.DataFrame) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """The rows of each vector length, and their vectors as a matrix."""
    for n, same in rows.groupby(rows.v.map(len)):
        yield same, np.array(same.v.to_list(), float).reshape(len(same), n)


def _with_floor(queries: Iterator[pd.DataFrame], pilot: pd.DataFrame, k: int) -> Iterator[pd.DataFrame]:
    """Queries with the ``k``-th best score among the pilot rows, a lower bound of that among all."""
    near = {x.shape[1]: (own.vec_id.to_numpy(), x) for own, x in _by_length(pilot)}
    for batch in queries:
        for own, x in _by_length(batch):
            floor = np.full(len(own), NO_SCORE)
            ids, rows = near.get(x.shape[1], (np.array([]), None))
            if len(ids) > k:
                scores = np.where(own.vec_id.to_numpy()[:, None] == ids, NO_SCORE, x @ rows.T)
                floor = np.sort(scores, axis=1)[:, -k]
            yield own.assign(floor=floor)


def _query_blocks(files: list[str]) -> Iterator[pd.DataFrame]:
    for path in files:
        store, name = fs.FileSystem.from_uri(path)
        with store.open_input_file(name) as file:
            for batch in pq.ParquetFile(file).iter_batches(QUERY_BLOCK):
                yield batch.to_pandas()


def _search(batches: Iterator[pd.DataFrame], files: list[str], k: int) -> Iterator[pd.DataFrame]:
    floors: dict[tuple[int, int], np.ndarray] = {}  # by block and length: what earlier shards of this task have raised
    for shard in _shards(batches):
        trees = {x.shape[1]: BallTree(own.vec_id.to_numpy(), x) for own, x in _by_length(shard)}
        for block, queries in enumerate(_query_blocks(files)):
            for own, x in _by_length(queries):
                n = x.shape[1]
                if n not in trees:
                    continue
                ids, floor = own.vec_id.to_numpy(), floors.get((block, n), own.floor.to_numpy())
                scores, found = trees[n].search(ids, x, k, floor)
                floors[block, n] = np.maximum(floor, scores[:, -1])
                q, at = np.nonzero((scores > NO_SCORE) & (scores >= floor[:, None]))
                yield pd.DataFrame({"query_id": ids[q], "vec_id": found[q, at], "score": scores[q, at].astype("int64")})
