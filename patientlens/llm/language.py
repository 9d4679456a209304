"""Language identification: known words first, then ever shorter character n-grams.

A word seen in training is scored by its log frequency in each language.  Any other word falls back
to its character n-grams: the longest length of which training knows at least one.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
LETTERS = re.compile(r"[^\W\d_]+")
LONGEST = 5
MIN_WORD_COUNT = 2  # rarer words are left to their n-grams
WORDS_KEPT = 400_000  # unseen words whose scores a task remembers at a time
EVIDENCE = 20  # words that count at most towards the score


def _grams(word: str, n: int) -> list[str]:
    padded = f" {word} " if n > 1 else word
    return [padded[k:k + n] for k in range(len(padded) - n + 1)]


def train(docs: DataFrame, docs_per_language: int = 1000) -> dict[int, dict[str, dict[str, int]]]:
    """Counts of words (at 0) and of character n-grams (at n), each by language.

    ``docs`` has ``doc_id``, ``text`` and ``lang``; rows without any of them teach nothing.  About
    ``docs_per_language`` documents of each language are read, chosen by a hash of their id, so the
    model has a bounded size and can be sent to every task.
    """
    usable = docs.filter("doc_id IS NOT NULL AND text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "text", "lang")
    share = usable.groupBy("lang").agg((docs_per_language / F.count("*")).alias("share"))
    draw = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / F.lit(float(1 << 53))

    def count(batches):
        counts = Counter()
        for batch in batches:
            for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                for word, times in Counter(LETTERS.findall(text.lower())).items():
                    counts[lang, 0, word] += times
                    for n in range(1, LONGEST + 1):
                        for gram in _grams(word, n):
                            counts[lang, n, gram] += times
        columns = list(zip(*[(*key, times) for key, times in counts.items()])) or [[]] * 4
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int32(), pa.string(), pa.int64()))],
            ["lang", "n", "unit", "times"])

    # One row per language, so texts needn't be shuffled to meet it.
    totals = (usable.join(F.broadcast(share), "lang").filter(draw < F.col("share")).select("text", "lang")
              .mapInArrow(count, "lang string, n int, unit string, times long")
              .groupBy("lang", "n", "unit").agg(F.sum("times").alias("times"))
              .filter(F.col("times") >= MIN_WORD_COUNT).toArrow())
    model: dict[int, dict[str, dict[str, int]]] = {n: {} for n in range(LONGEST + 1)}
    for lang, n, unit, times in zip(*[c.to_pylist() for c in totals.columns]):
        model[n].setdefault(unit, {})[lang] = times
    return model


class Identifier:
    """Scores words and texts under a trained model."""

    def __init__(self, model: dict[int, dict[str, dict[str, int]]]):
        self.langs = sorted({lang for units in model.values() for of in units.values() for lang in of})
        self.scores = {n: self._logs(units) for n, units in model.items()}
        known, table = self.scores.pop(0)
        self.fixed, self.index = len(known), dict(known)
        self.table = np.vstack([table, np.zeros((WORDS_KEPT, len(self.langs)), np.float32)])

    def _logs(self, units):
        """Row of each unit, and log frequencies by row and language, with one count added to each."""
        at = {lang: k for k, lang in enumerate(self.langs)}
        table = np.ones((len(units), len(self.langs)))
        for row, of in enumerate(units.values()):
            for lang, times in of.items():
                table[row, at[lang]] += times
        return {unit: row for row, unit in enumerate(units)}, np.log(table / table.sum(axis=0)).astype(np.float32)

    def _unseen(self, word: str) -> np.ndarray | float:
        for n in range(LONGEST, 0, -1):
            known, table = self.scores[n]
            if rows := [known[g] for g in _grams(word, n) if g in known]:
                return table[rows].mean(axis=0)
        return 0.0

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language, with its share of the probability; ``und`` and 0 without a letter."""
        words = LETTERS.findall((text or "").lower())
        if not self.langs or not any(c.isalpha() for w in words for c in w):
            return UNDETERMINED, 0.0
        total = np.zeros(len(self.langs))
        for k in range(0, len(words), WORDS_KEPT // 2):
            total += self._sum(words[k:k + WORDS_KEPT // 2])
        odds = np.exp((total - total.max()) / len(words) * min(len(words), EVIDENCE))
        return self.langs[int(odds.argmax())], float(odds.max() / odds.sum())

    def _sum(self, words: list[str]) -> np.ndarray:
        """Sum of the words' scores; forgets unseen words of earlier texts when there are too many."""
        new = {w for w in words if w not in self.index}
        if len(self.index) + len(new) > self.fixed + WORDS_KEPT:
            self.index = dict(list(self.index.items())[:self.fixed])
            new = {w for w in words if w not in self.index}
        for word in sorted(new):
            self.table[len(self.index)] = self._unseen(word)
            self.index[word] = len(self.index)
        return self.table[[self.index[w] for w in words]].sum(axis=0, dtype=np.float64)


def identify(docs: DataFrame, model: dict[int, dict[str, dict[str, int]]]) -> DataFrame:
    """All rows and columns of ``docs``, then ``lang_pred`` and ``score`` (0 to 1).

    Only texts are looked at.  A text that is NULL or has no letter gets ``und`` and 0, as does every
    text if the model has learned nothing.
    """
    docs = docs.drop("lang_pred", "score")
    at = docs.columns.index("text")
    shared = docs.sparkSession.sparkContext.broadcast(model)  # of bounded size

    def run(batches):
        identifier = Identifier(shared.value)
        for batch in batches:
            found = [identifier.predict(t) for t in batch.column(at).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                [*batch.schema.names, "lang_pred", "score"])

    schema = docs.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema
    return docs.mapInArrow(run, schema)
