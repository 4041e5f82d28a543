"""Exact search for the largest inner products with ball trees.

The vectors are dealt into shards of bounded size.  Each shard builds a ball
tree; a block of queries visits its nodes by falling upper bound of the inner
product, and a query leaves a node that cannot beat its current k-th score.
A first round searches one shard per query; the k-th score found there goes
along as the floor for all other shards.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.textops import read_table

SHARD_ROWS = 4096
BLOCK_ROWS = 8192
LEAF_ROWS = 128
MIN_SHARDS = 48
EMPTY = np.iinfo(np.int64).min


class BallTree:
    """Balls over rows of ``vectors``; node i has centre, radius and either two children or a range of rows."""

    def __init__(self, vectors: np.ndarray):
        self.vectors, self.order = vectors, np.arange(len(vectors))
        self.centres, self.radii, self.children, self.ranges = [], [], [], []
        self._build(0, len(vectors))

    def _build(self, lo: int, hi: int) -> int:
        rows = self.vectors[self.order[lo:hi]]
        centre, node = rows.mean(axis=0), len(self.centres)
        away = np.sqrt(((rows - centre) ** 2).sum(axis=1))
        self.centres.append(centre)
        self.radii.append(away.max())
        self.children.append(None)
        self.ranges.append((lo, hi))
        if hi - lo > LEAF_ROWS and away.max() > 0:
            axis = rows[away.argmax()] - centre
            mid = (hi - lo) // 2
            self.order[lo:hi] = self.order[lo:hi][np.argpartition(rows @ axis, mid)]
            self.children[node] = (self._build(lo, lo + mid), self._build(lo + mid, hi))
        return node

    def bounds(self, queries: np.ndarray, lengths: np.ndarray, node: int) -> np.ndarray:
        """No row of the node has a larger inner product (with room for rounding)."""
        bound = queries @ self.centres[node] + lengths * self.radii[node]
        return bound + 1e-9 * (1 + np.abs(bound) + lengths * self.radii[node])


def search(ids: np.ndarray, vectors: np.ndarray, queries: np.ndarray, floors: np.ndarray,
           k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query number, score, row id) of each query's k best rows that reach its floor; ties go to the smaller id."""
    by_id = np.argsort(ids, kind="stable")
    ids, vectors = ids[by_id], vectors[by_id]
    tree, lengths, n = BallTree(vectors), np.sqrt((queries ** 2).sum(axis=1)), len(ids)
    # One whole number holds a score and, below it, the place of the row: larger is better.
    best = np.full((len(queries), k), EMPTY)
    kth = floors.copy()
    heap = [(-np.inf, 0, np.arange(len(queries)))]
    while heap:
        _, node, active = heapq.heappop(heap)
        active = active[tree.bounds(queries[active], lengths[active], node) >= kth[active]]
        if not len(active):
            continue
        if tree.children[node]:
            for child in tree.children[node]:
                heapq.heappush(heap, (-tree.bounds(queries[active], lengths[active], child).max(), child, active))
            continue
        leaf = tree.order[slice(*tree.ranges[node])]
        scores = (queries[active] @ vectors[leaf].T).astype("int64")
        both = np.hstack([best[active], scores * n + (n - 1 - leaf)])
        best[active] = np.partition(both, both.shape[1] - k, axis=1)[:, -k:]
        worst = best[active].min(axis=1)
        kth[active] = np.where(worst == EMPTY, kth[active], np.maximum(kth[active], worst // n))
    query, place = np.nonzero((best != EMPTY) & (best // n >= floors[:, None]))
    found = best[query, place]
    return query, found // n, ids[n - 1 - found % n]


def _search_shard(k: int):
    def run(shard: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if not len(shard) or not len(queries):
            return pd.DataFrame({"query": [], "vec_id": [], "score": []}).astype(
                {"query": "int64", "vec_id": "int64", "score": "int64"})
        query, score, vec_id = search(
            shard["vec_id"].to_numpy(), np.stack(shard["vector"]).astype(float),
            np.stack(queries["vector"]).astype(float), queries["floor"].to_numpy(float), k)
        return pd.DataFrame({"query": queries["query"].to_numpy()[query], "vec_id": vec_id, "score": score})
    return run


def top_inner_products(vectors: DataFrame, is_query, k: int = 20, vec_id: str = "vec_id",
                       embedding: str = "embedding") -> DataFrame:
    """The ``k`` rows with the largest inner product for each row that meets ``is_query``, itself left out.

    ``vectors`` hold whole numbers whose products stay below 2**50.  Null, empty
    ids and vectors take no part, and only vectors of one length are compared.
    Ties go to the smaller id.  A repeated query row gets its answer once per
    row.  Returns query_id, rank, vec_id and score.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(embedding).alias("vector")).where(
        F.col("vec_id").isNotNull() & (F.size("vector") > 0))
    n_rows, n_queries = rows.agg(F.count("*"), F.count(F.when(is_query, 1))).first()
    shards = max(MIN_SHARDS, -(-n_rows // SHARD_ROWS))
    blocks = max(1, -(-n_queries // BLOCK_ROWS))
    product = F.aggregate(F.transform("vector", lambda x: x * x), F.lit(0.0), lambda a, b: a + b)
    queries = (rows.where(is_query).groupBy("vec_id", "vector").agg(F.count("*").alias("copies"))
               .select(F.xxhash64("vec_id", "vector").alias("query"), F.col("vec_id").alias("query_id"), "vector",
                       "copies", product.cast("long").alias("own_score"), F.size("vector").alias("width"),
                       F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"),
                       F.pmod(F.xxhash64("vec_id"), F.lit(shards)).alias("home")))
    dealt = rows.select("vec_id", "vector", F.size("vector").alias("width"),
                        F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(shards)).alias("shard"))
    keys, schema = ("shard", "block", "width"), "query long, vec_id long, score long"

    def searched(these: DataFrame, corpus: DataFrame) -> DataFrame:
        corpus = corpus.toDF(*corpus.columns)  # new columns: both sides come from the same table
        return these.groupBy(*keys).cogroup(corpus.groupBy(*keys)).applyInPandas(
            lambda q, c: _search_shard(k + 1)(c, q), schema)

    in_blocks = dealt.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>")))
    first = searched(queries.select("query", "vector", "width", "block", F.col("home").alias("shard"),
                                    F.lit(float("-inf")).alias("floor")), in_blocks)
    floors = (first.groupBy("query").agg(F.count("*").alias("n"), F.min("score").cast("double").alias("floor"))
              .where(F.col("n") > k).drop("n"))
    others = (queries.join(floors, "query", "left")
              .select("query", "vector", "width", "block", F.coalesce("floor", F.lit(float("-inf"))).alias("floor"),
                      F.explode(F.sequence(F.lit(0), F.lit(shards - 1)).cast("array<long>")).alias("shard")))
    found = searched(others, in_blocks).groupBy("query").agg(
        F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("score"), "vec_id"))).alias("best"))
    return _without_own_row(queries, found, k)


def _without_own_row(queries: DataFrame, found: DataFrame, k: int) -> DataFrame:
    """Take one row equal to the query out of the ``k + 1`` best and number the rest."""
    own = F.array_position("best", F.struct((-F.col("own_score")).alias("score"), F.col("query_id").alias("vec_id")))
    others = F.when(own > 0, F.filter("best", lambda b, i: i != own - 1)).otherwise(F.col("best"))
    return (queries.join(found, "query")
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select("query_id", F.posexplode(F.slice(others, 1, k)).alias("at", "hit"))
            .select("query_id", (F.col("at") + 1).cast("int").alias("rank"), F.col("hit.vec_id").alias("vec_id"),
                    (-F.col("hit.score")).alias("score")))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best partners of every twentieth embedding, components scaled to whole numbers."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    vectors = (read_table(spark, tables_dir, "embeddings").where(F.col("embedding").isNotNull() & finite)
               .select("vec_id", F.transform("embedding", lambda x: F.floor(64 * x.cast("double")).cast("double"))
                       .alias("embedding")))
    return top_inner_products(vectors, F.col("vec_id") % 20 == 0)
