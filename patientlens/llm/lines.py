"""Removal of lines that repeat across documents, found without moving texts.

To find them, only 128-bit hashes of lines are shuffled.  They are range-partitioned and sorted by hash, document
and position, so a line's first occurrence is followed by all others.  Ranges may split a line that
very many documents share: each task also gets the few rows next to its range.  What comes back is a
compressed bitmap of kept lines for each document that loses any.  Texts move once, to meet their bitmaps.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patientlens.session import checkpoint_dir, materialize

KEY = ["h1", "h2", "doc_id"]


def _line_hashes(docs: DataFrame, min_chars: int) -> DataFrame:
    """``h1``, ``h2``, ``doc_id`` and ``position`` of every line long enough."""
    def run(batches):
        digest = xxhash.xxh3_128_digest
        for batch in batches:
            hashes, ids, positions = [], [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                for position, line in enumerate(text.encode().split(b"\n")):
                    key = line.strip().lower()  # of bytes: ASCII white space and A-Z only
                    if len(key) >= min_chars and (key.isascii() or len(key.decode()) >= min_chars):
                        hashes.append(digest(key))
                        ids.append(doc_id)
                        positions.append(position)
            both = np.frombuffer(b"".join(hashes), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [pa.array(both[:, 0]), pa.array(both[:, 1]), pa.array(ids, pa.int64()), pa.array(positions, pa.int32())],
                [*KEY, "position"])

    texts = docs.filter("doc_id IS NOT NULL AND text IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(run, "h1 long, h2 long, doc_id long, position int")


def _distinct(rows: np.ndarray) -> np.ndarray:
    """For sorted rows: which differ from the one before."""
    return np.r_[True, (rows[1:] != rows[:-1]).any(axis=1)][:len(rows)]


def repeated(rows: np.ndarray, before: np.ndarray, after: np.ndarray, min_docs: int) -> np.ndarray:
    """Which rows (hash, hash, document; sorted) hold a later occurrence of a line in enough documents.

    ``before`` and ``after`` are the rows next to them in the whole order, ``min_docs`` of each.
    """
    every = np.concatenate([before, rows, after])
    new = _distinct(every)
    lines = every[new][:, :2]
    later = np.r_[False, (lines[1:] == lines[:-1]).all(axis=1)][:len(lines)]
    often, span = np.zeros(len(lines), bool), min_docs - 1
    full = (lines[span:] == lines[:len(lines) - span]).all(axis=1) if len(lines) > span else np.zeros(0, bool)
    for shift in range(min_docs):  # a row lies in a run of enough documents if any window over it does
        often[shift:shift + len(full)] |= full
    return (later & often)[np.cumsum(new) - 1][len(before):len(before) + len(rows)]


def _table(batches) -> np.ndarray:
    parts = [np.column_stack([b.column(k).to_numpy(zero_copy_only=False) for k in range(b.num_columns)]) for b in batches]
    return np.concatenate(parts) if parts else np.zeros((0, 4), np.int64)


def keep_bitmaps(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """``doc_id``, ``n_dropped`` and ``keep`` of each document that loses lines.

    Lines are equal if they are so without surrounding ASCII white space and with A-Z as a-z.  One of
    at least ``min_chars`` code points, found in at least ``min_docs`` documents, stays only in the
    one with the largest id.  ``keep`` is a zlib-compressed bitmap with a bit per line up to the last
    dropped one; later lines stay.  Rows with a NULL id or text lose nothing and don't count.
    """
    checkpoint_dir(docs.sparkSession)
    hashes = materialize(_line_hashes(docs, min_chars), "lines")
    order = ["h1", "h2", F.desc("doc_id"), "position"]
    # A checkpoint keeps each range as one partition, in order.
    ranges = hashes.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint()

    def borders(batches):
        rows = _table(batches)[:, :3]
        rows = rows[_distinct(rows)]
        if len(rows) > 2 * min_docs:
            rows = np.concatenate([rows[:min_docs], rows[-min_docs:]])
        part = np.full(len(rows), TaskContext.get().partitionId(), np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (part, *rows.T)], ["part", *KEY])

    # A few rows for each range, whatever the ranges hold.
    table = ranges.mapInArrow(borders, "part long, h1 long, h2 long, doc_id long").toPandas()
    table = table.sort_values("part", kind="stable")
    parts, ends = table["part"].to_numpy(), table[KEY].to_numpy(np.int64).reshape(-1, 3)

    def dropped(batches):
        rows = _table(batches)
        here = TaskContext.get().partitionId()
        before, after = ends[parts < here], ends[parts > here]
        before = before[_distinct(before)][-min_docs:]
        after = after[_distinct(after)][:min_docs]
        rows = rows[repeated(rows[:, :3], before, after, min_docs)]
        yield pa.RecordBatch.from_arrays([pa.array(rows[:, 2]), pa.array(rows[:, 3].astype(np.int32))], ["doc_id", "position"])

    def bitmaps(batches):
        for batch in batches:
            maps = []
            for positions in batch.column(1).to_pylist():
                bits = np.ones(max(positions) + 1, np.uint8)
                bits[positions] = 0
                # The padding of the last byte stands for kept lines, too.
                maps.append(zlib.compress(np.packbits(np.r_[bits, np.ones(-len(bits) % 8, np.uint8)]).tobytes()))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(maps, pa.binary())], ["doc_id", "n_dropped", "keep"])

    return (ranges.mapInArrow(dropped, "doc_id long, position int")
            .groupBy("doc_id").agg(F.collect_set("position").alias("positions"))
            .select("doc_id", "positions", F.size("positions").cast("long").alias("n_dropped"))
            .mapInArrow(bitmaps, "doc_id long, n_dropped long, keep binary"))


def kept_lines(text: str, keep: bytes) -> str:
    """The text without the lines whose bit is 0."""
    lines = text.split("\n")
    bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8))
    return "\n".join([line for k, line in enumerate(lines) if k >= len(bits) or bits[k]])


def drop_repeated_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """All rows and columns of ``docs``, texts without repeated lines, then ``n_lines`` and ``n_dropped``.

    ``n_lines`` counts before dropping.  A NULL text counts as one empty line and stays NULL.
    """
    added = [c for c in ("n_lines", "n_dropped") if c in docs.columns]
    docs = docs.drop(*added)
    maps = materialize(keep_bitmaps(docs, min_chars, min_docs), "bitmaps")
    schema = docs.withColumns({"n_lines": F.lit(0).cast("long"), "n_dropped": F.lit(0).cast("long")}).schema
    at, names = docs.columns.index("text"), schema.names

    def run(batches):
        for batch in batches:
            columns = batch.column(0).flatten()
            texts = [t if k is None else kept_lines(t, k) for t, k in zip(columns[at].to_pylist(), batch.column(3).to_pylist())]
            columns[at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays([*columns, batch.column(1), batch.column(2)], names)

    text = F.col("row.text")
    n_lines = F.coalesce(F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))) + 1, F.lit(1))
    rows = docs.select(F.struct("*").alias("row"))  # whatever the columns are called
    # Texts are always shuffled here: a plan that turns to it only beyond some size would surprise there.
    return rows.hint("merge").join(maps, F.col("row.doc_id") == F.col("doc_id"), "left").select(
        "row", n_lines.cast("long").alias("n_lines"), F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"),
        "keep").mapInArrow(run, schema)
