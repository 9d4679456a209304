"""Approximate nearest neighbours with an inverted multi-index.

Both halves of a vector are quantised on their own, so few centroids make many cells.  A query visits
cells by the sum of its halves' distances, taken from a heap, until they hold enough entries, which
are then compared on the original vectors.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patientlens.session import materialize

ROUNDS = 12  # of k-means
BLOCK = 64  # entries or queries that are compared at a time


def usable(vectors: DataFrame, is_query: Column, id_column: str = "vec_id", column: str = "embedding") -> DataFrame:
    """``id``, ``vector`` and ``is_query`` of the rows that can be compared.

    Rows without id, and vectors that are NULL, all zero or hold a NULL or non-finite component, are
    left out, as are those of another length than most.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(column).cast("array<float>").alias("vector"), is_query.alias("is_query"))
    fine = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = rows.filter(F.col("id").isNotNull() & F.col("vector").isNotNull() & fine & F.exists("vector", lambda x: x != 0))
    usual = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.filter(F.size("vector") == (usual["n"] if usual else 0))


def _vectors(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), len(flat) // max(len(column), 1))


def _distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances of all vectors to all centroids."""
    return (vectors**2).sum(axis=1)[:, None] + (centroids**2).sum(axis=1) - 2 * vectors @ centroids.T


def _centroids(vectors: np.ndarray, count: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    distinct = np.unique(vectors, axis=0)
    centroids = distinct[rng.choice(len(distinct), min(count, len(distinct)), replace=False)]
    for _ in range(ROUNDS):
        nearest = _distances(vectors, centroids).argmin(axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, vectors)
        many = np.bincount(nearest, minlength=len(centroids))[:, None]
        centroids = np.where(many > 0, sums / np.maximum(many, 1), centroids)
    return centroids


def visit(first: np.ndarray, second: np.ndarray, entries: np.ndarray, enough: float) -> list[int]:
    """Cells by the sum of two distances, until they hold ``enough`` entries.

    ``first`` and ``second`` are a query's distances to the centroids of each half, and ``entries``
    the number of entries of each cell.  The heap holds the next cell of each started row.
    """
    rows, columns = np.argsort(first), np.argsort(second)
    heap, found, cells = [(first[rows[0]] + second[columns[0]], 0, 0)], 0, []
    while heap and found < enough:
        _, i, j = heapq.heappop(heap)
        cell = int(rows[i]) * len(second) + int(columns[j])
        if entries[cell]:
            cells.append(cell)
            found += entries[cell]
        if j == 0 and i + 1 < len(rows):
            heapq.heappush(heap, (first[rows[i + 1]] + second[columns[0]], i + 1, 0))
        if j + 1 < len(columns):
            heapq.heappush(heap, (first[rows[i]] + second[columns[j + 1]], i, j + 1))
    return cells


def _blocks(rows: DataFrame, rows_by_cell: DataFrame, name: str) -> DataFrame:
    """Rows of a cell in lists of about ``BLOCK``; a cell of any size gets as many lists as it needs."""
    at = F.pmod(F.xxhash64("id"), F.ceil(F.col("count") / BLOCK))
    return (rows.join(F.broadcast(rows_by_cell), "cell").groupBy("cell", at.alias("block"))
            .agg(F.collect_list("id").alias(f"{name}_ids"), F.collect_list("vector").alias(f"{name}_vectors"))
            .drop("block"))


def nearest(vectors: DataFrame, is_query: Column, k: int = 10, centroids: int = 32, share: float = 0.55,
            sample_rows: int = 16384, id_column: str = "vec_id", column: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``: the ``k`` nearest found for each query.

    Queries are the rows that satisfy ``is_query``, and candidates all rows but the query's own.
    ``score`` is the Euclidean distance of the original vectors; equal ones go by id.  Centroids come
    from at most ``sample_rows`` vectors; every vector is indexed.  A query compares ``share`` of all
    entries at least, and never fewer than ``k`` others if there are as many: vectors without much structure need a large one to find 9 of 10 neighbours.
    """
    rows = usable(vectors, is_query, id_column, column)
    queries = rows.filter("is_query").drop("is_query")
    # Of equal vectors only the first k + 1 can be among the k nearest of any query.
    equal = Window.partitionBy(F.xxhash64("vector"), "vector").orderBy("id")
    rows = materialize(rows.withColumn("n", F.row_number().over(equal)).filter(F.col("n") <= k + 1).drop("n", "is_query"), "vectors")
    sample = _vectors(rows.orderBy(F.xxhash64("id"), "id").limit(sample_rows).select("vector").toArrow()
                      .column(0).combine_chunks())
    result = "query_id long, vec_id long, score double"
    if not len(sample):
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    half = sample.shape[1] // 2
    books = [_centroids(sample[:, :half], centroids), _centroids(sample[:, half:], centroids)]

    def assign(batches):
        for batch in batches:
            v = _vectors(batch.column(1))
            cell = _distances(v[:, :half], books[0]).argmin(axis=1) * len(books[1]) + _distances(v[:, half:], books[1]).argmin(axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell)], ["id", "vector", "cell"])

    schema = "id long, vector array<float>, cell long"
    entries = materialize(rows.mapInArrow(assign, schema), "entries")
    by_cell = entries.groupBy("cell").count()  # at most the square of the number of centroids
    filled = np.zeros(len(books[0]) * len(books[1]), np.int64)
    for cell, count in by_cell.collect():
        filled[cell] = count

    def probe(batches):
        for batch in batches:
            v = _vectors(batch.column(1))
            ends = zip(_distances(v[:, :half], books[0]), _distances(v[:, half:], books[1]))
            for k0, (a, b) in enumerate(ends):
                cells = visit(a, b, filled, max(k + 1, share * filled.sum()))
                row = pa.array([k0] * len(cells))
                yield pa.RecordBatch.from_arrays([*[c.take(row) for c in batch.columns], pa.array(cells, pa.int64())], ["id", "vector", "cell"])

    probes = materialize(queries.mapInArrow(probe, schema), "probes")

    def compare(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                q_ids, q, v_ids, v = (batch.column(c)[row].values for c in range(1, 5))
                q_ids, v_ids = q_ids.to_numpy(), v_ids.to_numpy()
                score = np.sqrt(((_vectors(q)[:, None] - _vectors(v)[None]) ** 2).sum(axis=2)).ravel()
                query, found = np.repeat(q_ids, len(v_ids)), np.tile(v_ids, len(q_ids))
                order = np.lexsort((found, score, query))
                order = order[query[order] != found[order]]
                begins = np.flatnonzero(np.r_[True, query[order][1:] != query[order][:-1]]) if len(order) else order
                rank = np.arange(len(order)) - np.repeat(begins, np.diff(np.r_[begins, len(order)]))
                order = order[rank < k]
                yield pa.RecordBatch.from_arrays([pa.array(query[order]), pa.array(found[order]), pa.array(score[order])], ["query_id", "vec_id", "score"])

    pairs = _blocks(probes, probes.groupBy("cell").count(), "query").join(_blocks(entries, by_cell, "entry"), "cell")
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (pairs.mapInArrow(compare, result).withColumn("rank", F.row_number().over(best))
            .filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
