"""Near-duplicate groups by SimHash fingerprints, found with a covering code.

Each third of a 64-bit fingerprint is read as a word of the binary Golay code, in which
every 23-bit word lies within 3 bits of exactly one codeword.  Three codewords form an anchor.  A
fingerprint lives at its nearest anchor and is also sent to every anchor that a fingerprint within
the threshold could live at: within the covering radius plus the threshold.  Fingerprints are then
compared anchor by anchor, which finds every pair within the threshold and needs no other comparison.
"""

from __future__ import annotations

from itertools import combinations, product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patientlens.llm.components import connected_components
from patientlens.session import materialize

SEED = 42
LENGTH, CHECK_BITS, RADIUS = 23, 11, 3
GENERATOR = 0b110001110101  # x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1 generates the Golay code
PARTS = ((0, 22), (22, 21), (43, 21))  # first bit and width of each part of a fingerprint
HASHES_AT_ONCE = 1 << 17


def _fingerprint(text: str | None, shingle: int) -> int:
    """Majority of the bits of all shingle hashes; 0 without words."""
    words = b" ".join((text or "").encode().lower().split())  # both know ASCII only
    if not words:
        return 0
    spaces = np.flatnonzero(np.frombuffer(words, np.uint8) == 32)
    starts = [0, *(spaces + 1).tolist()]
    ends = [*spaces.tolist(), len(words)][min(shingle, len(starts)) - 1:]
    count, digest = np.zeros(64, np.int64), xxhash.xxh64_digest
    for k in range(0, len(ends), HASHES_AT_ONCE):
        each = [digest(words[a:b], SEED) for a, b in zip(starts[k:k + HASHES_AT_ONCE], ends[k:k + HASHES_AT_ONCE])]
        bits = np.unpackbits(np.frombuffer(b"".join(each), np.uint8)).reshape(-1, 64)
        count += bits.sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * count > len(ends)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (64 bits as a long) of every whole text.

    Words are separated by ASCII white space, A-Z count as a-z, and every shingle counts as often as
    it occurs.  A text of fewer words is one shingle; a NULL text or one without words gets 0.
    """
    def run(batches):
        for batch in batches:
            prints = [_fingerprint(t, shingle) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], ["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(run, f"doc_id {kind}, fingerprint long")


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit words by the generator; 0 for codewords."""
    rest = words.copy()
    for bit in range(LENGTH - 1, CHECK_BITS - 1, -1):
        rest ^= ((rest >> bit) & 1) * (GENERATOR << (bit - CHECK_BITS))
    return rest


def _changes(threshold: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For 0 to ``threshold`` bits beyond the radius: how to reach the codewords that far from a word.

    Each entry lists, in order of the word's syndrome, the changes to its 12 leading bits, which name
    a codeword, and where each syndrome's changes begin.
    """
    out = []
    for beyond in range(threshold + 1):
        weights = range(RADIUS + 1) if not beyond else [RADIUS + beyond]
        errors = np.array([sum(1 << b for b in bits) for w in weights for bits in combinations(range(LENGTH), w)])
        of = _syndromes(errors)
        order = np.argsort(of, kind="stable")
        out.append((errors[order] >> CHECK_BITS, np.searchsorted(of[order], np.arange((1 << CHECK_BITS) + 1))))
    return out


def anchors(prints: np.ndarray, threshold: int, changes: list) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``prints`` and the anchors, within radius plus threshold, that each is sent to."""
    bits = prints.view(np.uint64)
    parts = [((bits >> np.uint64(64 - at - width)) & np.uint64((1 << width) - 1)).astype(np.int64) for at, width in PARTS]
    syndromes = [_syndromes(p) for p in parts]
    rows, found = [], []
    for beyond in product(range(threshold + 1), repeat=len(PARTS)):
        if sum(beyond) > threshold:
            continue
        row, anchor = np.arange(len(prints)), np.zeros(len(prints), np.int64)
        for part, syndrome, extra in zip(parts, syndromes, beyond):
            change, begin = changes[extra]
            first, many = begin[syndrome[row]], np.diff(begin)[syndrome[row]]
            step = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
            pick = np.repeat(first, many) + step
            row, anchor = np.repeat(row, many), np.repeat(anchor, many)
            anchor = (anchor << (LENGTH - CHECK_BITS)) | ((part[row] >> CHECK_BITS) ^ change[pick])
        rows.append(row)
        found.append(anchor)
    return np.concatenate(rows), np.concatenate(found)


def _send(prints: DataFrame, threshold: int, name: str) -> DataFrame:
    def run(batches):
        changes = _changes(threshold)
        for batch in batches:
            every = batch.column(0).to_numpy(zero_copy_only=False)
            for k in range(0, len(every), 2000):
                row, anchor = anchors(some := every[k:k + 2000], threshold, changes)
                yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(some[row])], ["anchor", name])

    return prints.mapInArrow(run, f"anchor long, {name} long")


def near_pairs(prints: DataFrame, threshold: int = 2) -> DataFrame:
    """Every pair ``a`` < ``b`` of the distinct fingerprints that differ in at most ``threshold`` bits.

    A pair meets at the one anchor where ``a`` lives.  Rows of a busy anchor can be split over tasks,
    as the comparison is a plain join.
    """
    homes = _send(prints, 0, "a").hint("shuffle_hash")
    return (_send(prints, threshold, "b").join(homes, "anchor")
            .filter((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= threshold))
            .select("a", "b"))


def near_duplicates(docs: DataFrame, shingle: int = 3, threshold: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id`` of every row of ``docs``.

    Documents whose fingerprints differ in at most ``threshold`` bits are linked; ``component_id`` is
    the smallest id reachable over links.  Equal fingerprints are compared once, whatever their number.
    """
    every = materialize(fingerprints(docs, shingle), "fingerprints")
    distinct = materialize(every.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprints")
    linked = materialize(connected_components(near_pairs(distinct.select("fingerprint"), threshold))
                         .join(distinct, F.col("node") == F.col("fingerprint")), "components")
    roots = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = linked.join(roots, "root").select("fingerprint", "component_id")
    groups = distinct.join(groups, "fingerprint", "left").select(
        "fingerprint", F.coalesce("component_id", "first_id").alias("component_id"))
    return every.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, threshold: int = 2) -> DataFrame:
    """Of each group of near-duplicates the document with the smallest id; columns unchanged.

    Rows that repeat both id and text count once.  Rows without id aren't compared, and stay.
    """
    named = docs.filter("doc_id IS NOT NULL")
    kept = near_duplicates(named, shingle, threshold).filter("doc_id = component_id").select("doc_id").distinct()
    return (named.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]).select(*docs.columns)
            .union(docs.filter("doc_id IS NULL")))
