"""Encoding and decoding against the sentencepiece library."""

import os
import random

import pytest
import sentencepiece

from patientlens.llm import pieces
from tests.llm.rows import documents

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


def test_documents_encode_and_decode_like_the_library(spark, library):
    docs = documents(spark)
    ids = pieces.encode_pieces(docs.withColumn("ids", docs["doc_id"]), MODEL)
    rows = pieces.decode_pieces(ids, MODEL).collect()
    assert len(rows) == docs.count()
    for row in rows:
        expected = library.encode(row["text"] or "")
        assert row["ids"] == expected
        assert row["decoded"] == library.decode(expected)


def test_odd_texts_encode_like_the_library(library):
    rng = random.Random(3)
    texts = [" " * 100, " " * 33 + "x", "x" + " " * 500 + "y", "▁▁foo", "a" * 3000, "<s> </s> <0x0A>", "hehe" * 50, "\n\n a"]
    texts += ["".join(rng.choice(" ab\nthe ing▁é日.") for _ in range(rng.randrange(60))) for _ in range(3000)]
    model = pieces.Pieces(open(MODEL, "rb").read())
    for text, ids in zip(texts, model.encode(texts)):
        found = memoryview(ids).cast("i").tolist()
        assert found == library.encode(text)
        assert model.decode(found) == library.decode(found)


def test_no_documents(spark):
    rows = pieces.decode_pieces(pieces.encode_pieces(documents(spark).limit(0), MODEL), MODEL)
    assert rows.columns[-2:] == ["ids", "decoded"] and rows.count() == 0
