"""Exact nearest neighbours by inner product, computed in blocks.

Vectors are rounded to 8-bit numbers, block against block.  The rounding errors
of both sides bound how far each product can be off, so a candidate is dropped
only if it cannot be among the nearest.  The few that survive are computed
again from the original vectors in double precision.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 8192
QUERY_ROWS = 1024
QUERIES_AT_ONCE = 256


def _usable(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Distinct rows whose vector has only finite components, not all zero."""
    vector = vectors[vector_column].cast("array<double>")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    rows = vectors.select(vectors[id_column].cast("long").alias("vec_id"), vector.alias("vector"))
    return rows.filter(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0)).distinct()


def _blocks(rows: DataFrame, size: int) -> DataFrame:
    """Rows packed by the thousand: ids and matrix of each block as bytes; a block has one vector length."""
    count = max(1, -(-rows.count() // size))

    def pack(table: pa.Table) -> pa.Table:
        ids = table["vec_id"].to_numpy()
        flat = table["vector"].combine_chunks().flatten().to_numpy()
        width = len(flat) // len(ids)
        return pa.table({"width": [width], "ids": [ids.tobytes()], "matrix": [flat.tobytes()]})

    keyed = rows.select("vec_id", "vector", F.size("vector").cast("long").alias("width"),
                        F.pmod(F.xxhash64("vec_id"), F.lit(count)).alias("part"))
    return keyed.groupBy("width", "part").applyInArrow(pack, "width long, ids binary, matrix binary")


def _rounded(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """8-bit rows, their scales, and the lengths of the rounded rows and of what rounding took away."""
    scale = np.abs(matrix).max(axis=1) / 127
    small = np.rint(matrix / scale[:, None]).astype(np.int8)
    back = small * scale[:, None]
    return small, scale, np.linalg.norm(back, axis=1), np.linalg.norm(matrix - back, axis=1)


def nearest_in_block(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, matrix: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Up to ``k`` nearest rows of ``matrix`` for each query: query ids, row ids and inner products."""
    small, scale, length, lost = _rounded(matrix)
    small = small.astype(np.float32).T  # whole numbers below 2**24 stay exact in these products
    out = []
    for at in range(0, len(queries), QUERIES_AT_ONCE):
        part, part_ids = queries[at : at + QUERIES_AT_ONCE], query_ids[at : at + QUERIES_AT_ONCE]
        q_small, q_scale, _, q_lost = _rounded(part)
        about = (q_small.astype(np.float32) @ small) * (q_scale[:, None] * scale)
        slack = np.linalg.norm(part, axis=1)[:, None] * lost + q_lost[:, None] * length
        slack += 1e-9 * (1 + np.abs(about))
        own = part_ids[:, None] == ids
        sure = np.where(own, -np.inf, about - slack)
        least = np.partition(sure, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(part), -np.inf)
        survivors = (about + slack >= least[:, None]) & ~own
        for i in range(len(part)):
            rows = np.flatnonzero(survivors[i])
            score = (matrix[rows] * part[i]).sum(axis=1)
            order = np.lexsort((ids[rows], -score))[:k]
            out.append((np.full(len(order), part_ids[i]), ids[rows[order]], score[order]))
    return tuple(np.concatenate(x) for x in zip(*out))


def nearest_neighbours(
    vectors: DataFrame, is_query: Column, k: int = 20, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """The ``k`` rows with the largest inner product for every query row, ties to the smaller id.

    ``is_query`` is a condition on ``vec_id``; all other usable rows are
    candidates, the query's own id excepted.  Returns ``query_id``, ``rank``
    (from 1), ``vec_id`` and ``score``.  Rows whose id or vector is null, zero
    or not finite take no part; vectors of unequal length are never compared;
    repeated rows count once.
    """
    rows = _usable(vectors, id_column, vector_column)
    blocks = _blocks(rows, BLOCK_ROWS).withColumn("block", F.xxhash64("ids"))
    queries = _blocks(rows.filter(is_query), QUERY_ROWS).select(
        "width", F.col("ids").alias("query_ids"), F.col("matrix").alias("queries")
    )
    tiles = blocks.join(queries, "width").repartition("block", F.xxhash64("query_ids"))

    def search(batches):
        for batch in batches:
            for tile in batch.to_pylist():
                shape = (-1, tile["width"])
                found = nearest_in_block(
                    np.frombuffer(tile["query_ids"], np.int64), np.frombuffer(tile["queries"]).reshape(shape),
                    np.frombuffer(tile["ids"], np.int64), np.frombuffer(tile["matrix"]).reshape(shape), k,
                )
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["query_id", "vec_id", "score"])

    def merge(key: tuple, found: pd.DataFrame) -> pd.DataFrame:
        best = heapq.nsmallest(k, set(zip(-found["score"], found["vec_id"])))
        return pd.DataFrame({
            "query_id": key[0], "rank": range(1, len(best) + 1),
            "vec_id": [vec_id for _, vec_id in best], "score": [-score for score, _ in best],
        })

    near = tiles.select("width", "ids", "matrix", "query_ids", "queries").mapInArrow(
        search, "query_id long, vec_id long, score double"
    )
    return near.groupBy("query_id").applyInPandas(merge, "query_id long, rank int, vec_id long, score double")
