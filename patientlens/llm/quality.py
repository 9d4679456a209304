"""Quality of texts by an n-gram model of trusted ones.

The model is an interpolated modified Kneser-Ney model over bytes, so it covers every script.  Its
counts stay in tables split by n-gram.  Documents are dealt into blocks, as compressed packs.  A block
lists the distinct n-grams that it holds, joins look up their probabilities, and it scores its texts.

A text of one word over and over is as likely to such a model as others.  So passages that span several
words are compared too, and a text that mostly repeats itself isn't kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patientlens.session import materialize

ORDER = 5
BLOCK_DOCS = 8000  # twice as many documents have only a sixth more distinct n-grams
BYTES_AT_ONCE = 1 << 21
START = b"\0" * (ORDER - 1)  # stands before every text
PASSAGE = 24  # bytes, several words in most scripts


def _codes(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """N-grams of the texts as integers, and the text of each, for about ``BYTES_AT_ONCE`` at a time."""
    part, size = [], 0
    for row, text in enumerate(texts):
        data = START + text.encode()
        for begin in range(0, max(len(data) - ORDER + 1, 0), BYTES_AT_ONCE):
            part.append((row, data[begin:begin + BYTES_AT_ONCE + ORDER - 1]))
            size += len(part[-1][1])
            if size > BYTES_AT_ONCE:
                yield _pack(part)
                part, size = [], 0
    if part:
        yield _pack(part)


def _pack(part: list[tuple[int, bytes]]) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer(b"".join([d for _, d in part]), np.uint8).astype(np.int64)
    code = np.zeros(len(data) - ORDER + 1, np.int64)
    for k in range(ORDER):
        code = (code << 8) | data[k:len(data) - ORDER + 1 + k]
    sizes = np.array([len(d) for _, d in part])
    # The last n-grams of a piece would run into the next one.
    place = np.arange(len(data)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    whole = (place <= np.repeat(sizes, sizes) - ORDER)[:len(code)]
    return code[whole], np.repeat([row for row, _ in part], sizes)[:len(code)][whole]


def _passages(data: np.ndarray) -> Iterator[np.ndarray]:
    """Hashes of all passages of a text, in parts."""
    for begin in range(0, len(data) - PASSAGE + 1, BYTES_AT_ONCE):
        eight = data[begin:begin + BYTES_AT_ONCE + PASSAGE - 1].astype(np.uint64)
        for k in (1, 2, 4):
            eight = (eight[:-k] << np.uint64(8 * k)) | eight[k:]
        mixed = np.zeros(len(eight) - PASSAGE + 8, np.uint64)
        for k in range(0, PASSAGE, 8):
            mixed = (mixed ^ eight[k:k + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(32)
        yield mixed


def repeated_share(text: str) -> float:
    """Share of a text's passages, one from each byte on, that stood in it before.

    Every passage counts.  To bound memory, a long text is passed several times, each time for another
    class of hashes; equal passages are in the same class.
    """
    data = np.frombuffer(text.encode(), np.uint8)
    classes, repeated = len(data) // (4 * BYTES_AT_ONCE) + 1, 0
    for k in range(classes):
        found = [m[m % np.uint64(classes) == k] if classes > 1 else m for m in _passages(data)]
        passages = np.sort(np.concatenate([np.zeros(0, np.uint64), *found]))
        repeated += int((passages[1:] == passages[:-1]).sum())
    return repeated / max(len(data) - PASSAGE + 1, 1)


def _packs(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` by ``block``, many in one compressed ``pack``."""
    def run(batches):
        options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=6))
        for batch in batches:
            of = batch.column(batch.num_columns - 1).to_numpy()
            order = np.argsort(of, kind="stable")
            batch, of = batch.take(pa.array(order)), of[order]
            begins = np.flatnonzero(np.r_[True, np.diff(of) != 0][:len(of)]).tolist()
            for a, b in zip(begins, [*begins[1:], len(of)]):
                out = pa.BufferOutputStream()
                with pa.ipc.new_stream(out, batch.schema, options=options) as stream:
                    stream.write_batch(batch.slice(a, b - a))
                yield pa.RecordBatch.from_arrays([pa.array([of[a]]), pa.array([out.getvalue().to_pybytes()])], ["block", "pack"])

    return docs.mapInArrow(run, "block long, pack binary")


def _unpack(table: pa.Table) -> Iterator[pa.Table]:
    for pack in table["pack"]:
        yield pa.ipc.open_stream(pack.as_buffer()).read_all()


def count_ngrams(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """``block``, ``gram`` and ``times``: distinct n-grams of each block, and how often trusted texts have them.

    ``docs`` has ``doc_id``, ``text`` and ``block``, and ``trusted`` the ids and blocks of the documents
    to learn from.
    """
    def count(table: pa.Table, known: pa.Table) -> pa.Table:
        grams, times = [], []
        for docs in _unpack(table):
            learn = pc.is_in(docs["doc_id"], value_set=known["doc_id"].combine_chunks()).to_numpy()
            for code, row in _codes([t or "" for t in docs["text"].to_pylist()]):
                inverse, distinct = pd.factorize(code)
                grams.append(distinct)
                times.append(np.bincount(inverse, learn[row], len(distinct)))
        inverse, distinct = pd.factorize(np.concatenate([*grams, np.zeros(0, np.int64)]), sort=True)  # sorted ones compress well
        total = np.bincount(inverse, np.concatenate([*times, np.zeros(0)]), len(distinct)).astype(np.int64)
        block = np.full(len(distinct), table["block"][0].as_py() if len(table) else 0, np.int64)
        return pa.table({"block": block, "gram": distinct, "times": total})

    return (_packs(docs).groupBy("block").cogroup(trusted.groupBy("block"))
            .applyInArrow(count, "block long, gram long, times long"))


def train(grams: DataFrame) -> list[tuple[DataFrame, DataFrame]]:
    """The model: for each order, from 1, what n-grams and histories contribute.

    ``grams`` has ``gram`` and ``times`` of the highest order.  The first table has ``gram`` and
    ``own``, the discounted share of its history's count; the second has ``history`` and ``rest``, the
    share left to the next lower order.  Lower orders count how many different bytes precede an n-gram.
    """
    model = []
    for order in range(ORDER, 0, -1):
        grams = materialize(grams, "ngrams")
        seen = grams.agg(*[F.count_if(F.col("times") == k).alias(f"n{k}") for k in range(1, 5)]).first()
        base = seen["n1"] / max(seen["n1"] + 2 * seen["n2"], 1)
        # Discounts for counts of 1, 2, and 3 or more; too few n-grams give the usual 0.5, 1 and 1.5.
        cuts = [k - (k + 1) * base * seen[f"n{k + 1}"] / seen[f"n{k}"] if seen[f"n{k}"] and base else k / 2 for k in (1, 2, 3)]
        cuts = [cut if 0 < cut <= k else k / 2 for k, cut in enumerate(cuts, 1)]
        cut = F.when(F.col("times") == 1, cuts[0]).when(F.col("times") == 2, cuts[1]).otherwise(cuts[2])
        history = F.shiftright("gram", 8).alias("history")
        totals = grams.groupBy(history).agg(F.sum("times").alias("total"), (F.sum(cut) / F.sum("times")).alias("rest"))
        own = (grams.withColumn("history", history).join(totals, "history")
               .select("gram", ((F.col("times") - cut) / F.col("total")).alias("own")))
        model.insert(0, (materialize(own, "ngrams"), materialize(totals.select("history", "rest"), "ngrams")))
        grams = grams.groupBy(F.col("gram").bitwiseAND((1 << 8 * (order - 1)) - 1).alias("gram")).agg(F.count("*").alias("times"))
    return model


def log_probabilities(grams: DataFrame, model: list[tuple[DataFrame, DataFrame]]) -> DataFrame:
    """``gram`` and ``logp`` of distinct n-grams: each order adds to what the next lower one gives."""
    chance = F.lit(1 / 256)
    for order, (own, rest) in enumerate(model, 1):
        part = F.col("gram").bitwiseAND((1 << 8 * order) - 1)
        own = own.select(F.col("gram").alias("_gram"), F.col("own").alias(f"own{order}"))
        rest = rest.select(F.col("history").alias("_history"), F.col("rest").alias(f"rest{order}"))
        grams = (grams.join(own, part == F.col("_gram"), "left").drop("_gram")
                 .join(rest, F.shiftright(part, 8) == F.col("_history"), "left").drop("_history"))
        chance = F.coalesce(f"own{order}", F.lit(0.0)) + F.coalesce(f"rest{order}", F.lit(1.0)) * chance
    return grams.select("gram", F.log(chance).cast("float").alias("logp"))


def perplexities(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """All columns of ``docs`` but ``text``, then ``perplexity`` per byte of the whole text and its ``repeated`` share.

    ``trusted`` has the ids (``doc_id``) of the documents that the model learns from.  The perplexity of
    a NULL or empty text is NULL.
    """
    docs = docs.drop("perplexity", "repeated", "block")
    blocks = F.lit(max(1, docs.count() // BLOCK_DOCS))
    # Rows without an id are told apart by their text.
    place = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("doc_id"))
    dealt = docs.withColumn("block", F.pmod(place, blocks))
    known = trusted.select("doc_id", F.pmod(F.xxhash64("doc_id"), blocks).alias("block"))
    asked = materialize(count_ngrams(dealt.select("doc_id", "text", "block"), known), "ngrams")
    model = train(asked.filter("times > 0").groupBy("gram").agg(F.sum("times").alias("times")))

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        index, logp, parts = pd.Index(answers["gram"].to_numpy()), answers["logp"].to_numpy().astype(np.float64), []
        for docs in _unpack(table):
            total, many = np.zeros(len(docs)), np.zeros(len(docs))
            texts = [t or "" for t in docs["text"].to_pylist()]
            for code, row in _codes(texts):
                inverse, distinct = pd.factorize(code)
                total += np.bincount(row, logp[index.get_indexer(distinct)][inverse], len(docs))
                many += np.bincount(row, minlength=len(docs))
            found = pa.array(np.exp(-total / np.maximum(many, 1)), pa.float64(), mask=many == 0)
            repeated = pa.array([repeated_share(t) for t in texts], pa.float64())
            parts.append(docs.drop_columns(["text", "block"]).append_column("perplexity", found).append_column("repeated", repeated))
        return pa.concat_tables(parts)

    answers = asked.select("block", "gram").join(log_probabilities(asked.select("gram").distinct(), model), "gram")
    schema = docs.drop("text").withColumn("perplexity", F.lit(None).cast("double")).withColumn("repeated", F.lit(None).cast("double")).schema
    # A block of empty texts asks for nothing, and still gets its rows.
    return _packs(dealt).groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, schema)


def classify(docs: DataFrame, trusted: DataFrame, quantile: float = 0.99, margin: float = 1.5,
             repeated: float = 0.3) -> DataFrame:
    """``doc_id``, ``lang``, ``perplexity`` and ``keep`` of every document.

    ``trusted`` has the ids of documents to learn from.  Four fifths of them train the model; the
    others set the limit of each language: the quantile of their perplexities, times a margin, as
    short texts vary more and a language may have few trusted ones.  Languages without any, NULL
    included, use the limit over all.  A NULL or empty text isn't kept, nor one of which more than
    ``repeated`` stood in it before, unless trusted texts repeat themselves as much at the quantile.
    """
    held_out = F.pmod(F.xxhash64(F.lit(3), "doc_id"), F.lit(5)) == 0
    known = trusted.select(F.col("doc_id").cast("long")).filter("doc_id IS NOT NULL").distinct()
    scored = materialize(perplexities(docs.select("doc_id", "lang", "text"), known.filter(~held_out)), "perplexities")
    limit = (margin * F.percentile_approx("perplexity", quantile, 100_000)).alias("limit")
    tests = scored.filter(held_out).join(known, "doc_id", "left_semi")
    overall, usual = tests.agg(limit, F.percentile_approx("repeated", quantile, 100_000)).first()
    by_lang = tests.filter("lang IS NOT NULL").groupBy("lang").agg(limit)
    keep = F.col("perplexity") <= F.coalesce("limit", F.lit(overall).cast("double"), F.lit(float("inf")))
    keep &= F.col("repeated") <= max(repeated, usual or 0)
    return scored.join(by_lang, "lang", "left").select(
        "doc_id", "lang", "perplexity", F.coalesce(keep, F.lit(False)).alias("keep"))
