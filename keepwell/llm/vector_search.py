"""Exact search for the highest inner products, score at a time over an impact-ordered index.

Vectors are quantised to integers.  A block of vectors is indexed by the impact
(magnitude) of its components: one segment holds the components of one impact
class, whatever their dimension.  Queries add up segments from the highest impact
down.  What is still missing of a score is bounded by the lengths of the query and
of the vector's unread part; reading stops only when these bounds prove that few
vectors can still be among the best, and those are scored exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

TOP = 20
SCALE = 64
BLOCK_VECTORS = 8192
BLOCK_QUERIES = 1024


def quantised(vector: Column) -> Column:
    """Components times ``SCALE``, rounded down; null for vectors that are null or hold a null or non-finite component."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(F.coalesce(finite, F.lit(False)), F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE).cast("long")))


def _segments(vectors: np.ndarray) -> list[np.ndarray]:
    """The components of each impact class (powers of two), highest first; all others are 0."""
    size = np.abs(vectors)
    edges = [0, *(1 << k for k in range(2, 63) if (1 << k) <= size.max(initial=0)), None]
    return [np.where((size >= low) & ((size < high) if high else True), vectors, 0)
            for low, high in zip(edges[-2::-1], edges[:0:-1])]


def best_scores(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, own: np.ndarray, top: int) -> tuple:
    """Query index, vector index and score of each query's ``top`` vectors; ``ids`` ascend, equal ids are the query itself."""
    most = int(max(np.abs(vectors).max(initial=0), np.abs(queries).max(initial=0)))
    width = vectors.shape[1]
    kind = np.float32 if most * most * width < 1 << 23 else np.float64 if most * most * width < 1 << 52 else np.int64
    asked, need = queries.astype(kind), min(top + 1, len(ids))  # one more: the query itself may be among them
    reach = np.sqrt((queries.astype(float) ** 2).sum(1)) * (1 + 1e-6)
    score, unread = np.zeros((len(queries), len(ids)), kind), vectors.copy()
    segments = _segments(vectors)
    for number, segment in enumerate(segments):
        score += asked @ segment.astype(kind).T
        unread -= segment
        rest = np.sqrt((unread.astype(float) ** 2).sum(1)) * (1 + 1e-6)
        if number + 1 < len(segments) and number == 0:
            continue  # too much is missing for a proof
        slack = reach[:, None].astype(np.float32) * rest[None, :].astype(np.float32) * np.float32(1.00001)
        floor = np.partition(score - slack, len(ids) - need, axis=1)[:, len(ids) - need]
        possible = score + slack >= floor[:, None]
        if possible.sum() <= 8 * need * len(queries) or number + 1 == len(segments):
            break
    out = []
    for q in range(len(queries)):
        some = np.flatnonzero(possible[q] & (ids != own[q]))
        exact = vectors[some] @ queries[q]
        order = np.lexsort((some, -exact))[:top]
        out.append((np.full(len(order), q), some[order], exact[order]))
    return tuple(np.concatenate(x) for x in zip(*out))


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(-1, width)


def nearest(vectors: DataFrame, is_query: Column, id_col: str = "vec_id", vector_col: str = "embedding", top: int = TOP) -> DataFrame:
    """The ``top`` rows with the highest integer inner product for every row that satisfies ``is_query``.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``.  Ties go to
    the smaller id.  A query is not compared with rows of its own id, and vectors
    are compared with those of the same length.  Vectors that are null or hold null
    or non-finite components, and rows with a null id, take no part.

    Queries meet all vectors block by block; only the best of a block leave its task.
    """
    rows = vectors.select(F.col(id_col).alias("id"), quantised(F.col(vector_col)).alias("v"), is_query.alias("asks"))
    rows = rows.filter("id is not null and v is not null")
    n, asking = rows.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    blocks, rounds = -(-n // BLOCK_VECTORS) or 1, -(-asking // BLOCK_QUERIES) or 1
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    place = lambda count: F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")
    rows = rows.withColumn("width", F.size("v"))
    index = rows.select("id", "v", "width", place(blocks).alias("block"), every(rounds).alias("round"))
    queries = rows.filter("asks").select("id", "v", "width", every(blocks).alias("block"), place(rounds).alias("round"))

    def search(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        width = key[0].as_py()
        if not left.num_rows or not right.num_rows:
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.int64())})
        right = right.sort_by("id")
        own, ids = left["id"].to_numpy(), right["id"].to_numpy()
        q, v, score = best_scores(_matrix(right["v"], width), ids, _matrix(left["v"], width), own, top)
        return pa.table({"query_id": own[q], "vec_id": ids[v], "score": score.astype(np.int64)})

    keys = ["width", "block", "round"]
    found = (queries.groupBy(*keys).cogroup(index.groupBy(*keys))
             .applyInArrow(search, "query_id bigint, vec_id bigint, score bigint"))
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 best matches in ``embeddings`` for every row whose ``vec_id`` is divisible by 20."""
    return nearest(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
