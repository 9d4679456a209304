"""Fingerprints whose differences follow the edit distance of texts.

A walk reads a text from its start: at every step it notes the current character, and a random table
shared by all texts decides whether it moves on.  After an insertion or deletion two walks soon meet
again, so texts a few edits apart give sequences that differ in few places.  A fingerprint samples
such places at an even rate over the whole text.  Longer texts have lower rates; the places of a lower
rate are among those of any higher one, so fingerprints of different rates can be compared.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CLASSES = 256  # of characters
STEPS = 4096  # after so many, each class goes on with the moves of another one, drawn anew every time
BAND = 6  # samples that agree in a band
AT_ONCE = 256  # texts in memory

_RNG = np.random.default_rng(20)


def _stays() -> list[bytes]:
    """For each row of moves and step: the number of steps that the walk stays at a character."""
    ahead = np.arange(STEPS)
    moves = _RNG.random((CLASSES, STEPS)) < 0.5
    moves[:, 255::256] = True  # so a stay fits into a byte, and none outlasts the table
    return [(np.flatnonzero(row)[np.searchsorted(np.flatnonzero(row), ahead)] + 1 - ahead).astype(np.uint8).tobytes() for row in moves]


STAYS = _stays()
SIGNS = np.frombuffer(b"0123456789abcdef", np.uint8)[_RNG.integers(0, 16, (256, CLASSES))]


@lru_cache(maxsize=1024)
def _rows(turn: int) -> list[bytes]:
    """The stays of each class in one turn of ``STEPS``.

    Turns differ, so walks that are whole turns apart don't stay so.
    """
    return [STAYS[k] for k in np.random.default_rng((22, turn)).permutation(CLASSES)]


def _second(windows: np.ndarray, level: int) -> np.ndarray:
    """1 where the sample of a window of 2 ** (level + 1) steps lies in its second half, else 0."""
    mixed = (windows.astype(np.uint64) + np.uint64(level << 40 | 1)) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
    return (mixed >> np.uint64(63)).astype(np.int64)


def _samples(text: str | None, level: int = 0) -> tuple[int, np.ndarray]:
    """Level and digits of a fingerprint, thinned out to a level if its own is lower."""
    if not text:
        return 0, np.zeros(0, np.uint8)
    own, digits = int(text[0], 16), np.frombuffer(text[1:].encode(), np.uint8)
    for k in range(own, level):
        windows = np.arange(len(digits) // 2)
        digits = digits[2 * windows + _second(windows, k)]
    return max(own, level), digits


def fingerprint(text: str) -> str:
    """The level as a hexadecimal digit, then one for the sample of each 2 ** level steps.

    There are about 3 to 6 times as many samples as the square root of the length.  Empty for an empty text.
    """
    if not text:
        return ""
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    classes = ((points ^ (points >> 8)) & 255).astype(np.uint8)
    step, turn, rows, stays = 0, 0, _rows(0), bytearray()
    note = stays.append
    for c in classes.tobytes():
        if step == STEPS:
            step, turn = 0, turn + 1
            rows = _rows(turn)
        stay = rows[c][step]
        step += stay
        note(stay)
    ends = np.cumsum(np.frombuffer(stays, np.uint8), dtype=np.int64)
    level = max(0, (len(classes).bit_length() - 2) // 2)
    places = np.arange(ends[-1] >> level)
    for k in reversed(range(level)):
        places = 2 * places + _second(places, k)
    read = classes[np.searchsorted(ends, places, side="right")]
    return f"{level:x}" + SIGNS[places % len(SIGNS), read].tobytes().decode()


def fingerprints(docs: DataFrame, names: dict[str, str] | None = None) -> DataFrame:
    """All rows and columns of ``docs``, then the fingerprint of each text column that ``names`` names.

    By default it is ``fingerprint`` for ``text``.  A NULL text counts as empty.
    """
    names = names or {"text": "fingerprint"}
    docs = docs.drop(*names.values())
    places = [docs.columns.index(column) for column in names]

    def run(batches):
        for batch in batches:
            for k in range(0, batch.num_rows, AT_ONCE):
                some = batch.slice(k, AT_ONCE)
                found = [pa.array([fingerprint(t or "") for t in some.column(at).to_pylist()], pa.string()) for at in places]
                yield pa.RecordBatch.from_arrays([*some.columns, *found], [*batch.schema.names, *names.values()])

    return docs.mapInArrow(run, docs.withColumns({name: F.lit("") for name in names.values()}).schema)


def _likeness(a: str | None, b: str | None) -> float:
    level = max(_samples(a)[0], _samples(b)[0])
    x, y = _samples(a, level)[1], _samples(b, level)[1]
    both = min(len(x), len(y))
    return float((x[:both] == y[:both]).sum() / max(len(x), len(y))) if len(x) or len(y) else 1.0


@F.pandas_udf(T.DoubleType())
def likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    """Share of samples that agree, of the longer fingerprint at the lower rate of both; 1 for two empty ones."""
    return pd.Series([_likeness(x, y) for x, y in zip(a, b)], dtype="float64")


def _shared(least: float) -> float:
    """Least share of all samples of two fingerprints, those of both counted once, that agree."""
    return least / (2 - least)


def _bands(prints: DataFrame, name: str, least: float, bands: int) -> DataFrame:
    """``band`` and the fingerprint, for each band of each level at which it can meet an alike one.

    For every place in a band, a random order of all possible samples picks the first one that the
    fingerprint has.  Two fingerprints pick the same with the probability of the share they have in
    common, wherever in the text that is.
    """
    more = 1 + int(np.log(1 / least) / np.log(4))  # levels that texts of so different length are apart

    def run(batches):
        factors = np.random.default_rng(21).integers(0, 1 << 62, bands * BAND, np.uint64) * np.uint64(2) + np.uint64(1)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                keys = []
                for level in range(_samples(text)[0], _samples(text)[0] + more + 1):
                    level, digits = _samples(text, level)
                    samples = np.arange(1, len(digits) + 1, dtype=np.uint64) << np.uint64(8) | digits
                    first = np.full(len(factors), np.iinfo(np.uint64).max)
                    for k in range(0, len(samples), 4096):
                        mixed = samples[k:k + 4096, None] * factors
                        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
                        first = np.minimum(first, (mixed ^ (mixed >> np.uint64(29))).min(axis=0))
                    keys += [f"{level}/{band}/{picked.tobytes().hex()}" for band, picked in enumerate(first.reshape(bands, BAND))]
                yield pa.RecordBatch.from_arrays([pa.array(keys, pa.string()), pa.array([text] * len(keys), pa.string())], ["band", name])

    return prints.mapInArrow(run, f"band string, {name} string")


def similar(queries: DataFrame, prints: DataFrame, least: float = 0.8, recall: float = 0.99) -> DataFrame:
    """``query``, ``found`` and ``likeness`` of the distinct fingerprints alike by ``least`` or more.

    Both inputs have one column of fingerprints, NULLs aside.  Candidates agree in at least one band, and are
    then compared in full.  There are so many bands that a pair alike by just ``least`` is found with the
    probability ``recall``, and closer ones more surely.  Copies of a text count once; join them back by
    fingerprint.
    """
    bands = int(np.ceil(np.log(1 - recall) / np.log1p(-_shared(least) ** BAND)))
    first, second = (df.toDF("f").filter("f IS NOT NULL").distinct() for df in (queries, prints))
    pairs = _bands(first, "query", least, bands).join(_bands(second, "found", least, bands), "band").select("query", "found").distinct()
    return pairs.withColumn("likeness", likeness("query", "found")).filter(F.col("likeness") >= least)
