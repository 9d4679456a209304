"""Files of token ids against the tokenizers library, whole and in part."""

import io
import os

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from patientlens.llm import tokenfiles
from tests.llm.rows import documents

WORDS, BYTES = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("word_bpe_49k.json", "byte_bpe_50k.json"))


@pytest.mark.parametrize("path", [WORDS, BYTES])
def test_files_hold_what_the_library_gives(spark, path):
    docs = documents(spark, [(None, "no id", "en", "s1"), (300, "It's <|endoftext|> 3 o'clock, DON'T\tpanic ÀÉ, ß. ﬁ á", "en", "s1")])
    library = Tokenizer.from_file(path)
    files = tokenfiles.write_token_files(docs, path, end_id=2)
    rows = tokenfiles.read_token_files(files).collect()
    expected, start = [], 0
    for row in sorted(docs.filter("doc_id IS NOT NULL").collect()):
        ids = [*library.encode(row["text"] or "", add_special_tokens=False).ids, 2]
        expected.append((row["doc_id"], start, len(ids), np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert sorted((r[0], r[1], r[2], bytes(r[3])) for r in rows) == expected
    some = tokenfiles.read_token_files(files, [204, 5, 77777]).collect()
    assert sorted((r[0], r[1], r[2], bytes(r[3])) for r in some) == [e for e in expected if e[0] in (5, 204)]


def test_a_reader_notices_damage_and_skips_other_frames():
    out = io.BytesIO()
    documents = [(k, np.arange(k * 50, dtype="<u4").tobytes()) for k in range(5)]
    assert tokenfiles.write_frames(out, documents) == (5, 4 * 500)
    data = bytearray(out.getvalue())
    assert [(r[0], r[2]) for r in tokenfiles.read_frames(pa.BufferReader(bytes(data)))] == documents
    data[20] ^= 255  # in the frame of document 1
    assert [r[0] for r in tokenfiles.read_frames(pa.BufferReader(bytes(data)), {3, 4})] == [3, 4]
    with pytest.raises(Exception):
        list(tokenfiles.read_frames(pa.BufferReader(bytes(data)), {1}))


def test_no_documents(spark):
    files = tokenfiles.write_token_files(documents(spark).limit(0), WORDS, end_id=2)
    assert tokenfiles.read_token_files(files).count() == 0
