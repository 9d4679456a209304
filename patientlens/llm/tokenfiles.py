"""Token ids in compressed files from which single documents can be read.

A file holds one zstandard frame for each document, in ascending order of their ids, then a frame with
those ids, and a seek table in the public seekable format: the compressed and uncompressed size and the
checksum of every frame.  A reader fetches the end of the file and the frames that it wants.  Tasks
write files under names of their own; only files listed in the returned table count, so repeated and
lost tasks leave nothing wrong behind.
"""

from __future__ import annotations

import struct
import uuid
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from patientlens.session import materialize, new_work_dir

TABLE_MAGIC, SEEKABLE_MAGIC = 0x184D2A5E, 0x8F92EAB1
WITH_CHECKSUMS = 0x80
ENTRY, FOOTER = struct.Struct("<III"), struct.Struct("<IBI")
LEVEL = 3
READ_AT_ONCE = 8 << 20
WORDS_KEPT = 800_000  # words whose ids a task remembers at a time


class Encoder:
    """Encodes texts with the tokenizers library, distinct words once.

    This suits tokenizers that drop white space; texts go to others whole.  Plain Latin words skip the
    library's normalisation if the tokenizer lower-cases, splits off punctuation and works on bytes,
    which a few words show.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        kept = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that stand for themselves
        moved = [b for b in range(256) if b not in set(kept)]
        self.letters = {b: 256 + k for k, b in enumerate(moved)}
        self.known: dict[str, bytes] = {}
        words = ["Them", "the.", "ÉTÉ,", "größe", "aaa", "ñandú."]
        whole = self._library(["".join(f"{w}\n " for w in words), *words])
        self.by_words = whole[0] == b"".join(whole[1:])
        self.plain = self.by_words and [self._latin(w) for w in words] == whole[1:]

    def _library(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)]

    def _latin(self, word: str) -> bytes:
        """Ids of Latin letters with or without a comma or full stop."""
        if word[-1] in ",.":
            return self._latin(word[:-1]) + self._latin_part(word[-1])
        return self.known.get(word) or self._latin_part(word)

    def _latin_part(self, part: str) -> bytes:
        piece = part.lower()
        if not piece.isascii():
            piece = piece.encode().decode("latin-1").translate(self.letters)
        return array("I", [t.id for t in self.tokenizer.model.tokenize(piece)]).tobytes()

    def _learn(self, words: Iterable[str]) -> None:
        others = []
        for word in words:
            letters = word[:-1] if word[-1:] in (",", ".") else word
            if self.plain and letters.isalpha() and max(letters) <= "ÿ":
                self.known[word] = self._latin(word)
            else:
                others.append(word)
        self.known.update(zip(others, self._library(others)))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        if not self.by_words:
            return self._library(texts)
        words = [t.replace("\n", " ").split(" ") for t in texts]
        new = set().union(*words).difference(self.known)
        if len(self.known) + len(new) > WORDS_KEPT:
            self.known = dict(islice(self.known.items(), WORDS_KEPT // 2))  # common words came first
            new = set().union(*words).difference(self.known)
        self._learn(new)
        return [b"".join(map(self.known.__getitem__, of)) for of in words]


@lru_cache(maxsize=1)
def _encoder(definition: str) -> Encoder:
    """Kept between the tasks of one worker, with the words that it knows."""
    return Encoder(definition)


def write_frames(out, documents: Iterable[tuple[int, bytes]]) -> tuple[int, int]:
    """Write documents, sorted by id, to an open file; returns how many, and the bytes of all ids."""
    compressor, table, ids, size = zstandard.ZstdCompressor(level=LEVEL), [], [], 0

    def add(data: bytes) -> None:
        frame = compressor.compress(data)
        out.write(frame)
        table.append(ENTRY.pack(len(frame), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))

    for doc_id, data in documents:
        add(data)
        ids.append(doc_id)
        size += len(data)
    add(np.array(ids, "<i8").tobytes())
    entries = b"".join(table)
    out.write(struct.pack("<II", TABLE_MAGIC, len(entries) + FOOTER.size) + entries)
    out.write(FOOTER.pack(len(table), WITH_CHECKSUMS, SEEKABLE_MAGIC))
    return len(ids), size


def read_frames(file, wanted: set[int] | None = None) -> Iterator[tuple[int, int, bytes]]:
    """Document id, number of ids before it in the file, and its ids; of all documents or the wanted ones.

    A frame that doesn't match its checksum raises an error.
    """
    end = file.size()
    frames, _, magic = FOOTER.unpack(file.read_at(FOOTER.size, end - FOOTER.size))
    if magic != SEEKABLE_MAGIC:
        raise ValueError("no seek table")
    entries = file.read_at(frames * ENTRY.size, end - FOOTER.size - frames * ENTRY.size)
    table = np.frombuffer(entries, "<u4").reshape(-1, 3).astype(np.int64)
    begins = np.cumsum(table[:, 0]) - table[:, 0]
    before = (np.cumsum(table[:, 1]) - table[:, 1]) // 4
    decompressor = zstandard.ZstdDecompressor()

    def frame(k: int, data: bytes) -> bytes:
        data = decompressor.decompress(data, max_output_size=int(table[k, 1])) if table[k, 1] else b""
        if xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != table[k, 2]:
            raise ValueError(f"frame {k} is damaged")
        return data

    ids = np.frombuffer(frame(frames - 1, file.read_at(int(table[-1, 0]), int(begins[-1]))), "<i8")
    chosen = np.arange(len(ids)) if wanted is None else np.flatnonzero(np.isin(ids, list(wanted)))
    while len(chosen):
        # Neighbouring frames are fetched together.
        near = (chosen - chosen[0] == np.arange(len(chosen))) & (begins[chosen] - begins[chosen[0]] < READ_AT_ONCE)
        run, chosen = chosen[:near.argmin() or len(near)], chosen[near.argmin() or len(near):]
        start = int(begins[run[0]])
        data = file.read_at(int(begins[run[-1]] + table[run[-1], 0]) - start, start)
        for k in run.tolist():
            at = int(begins[k]) - start
            yield int(ids[k]), int(before[k]), frame(k, data[at:at + int(table[k, 0])])


def write_token_files(docs: DataFrame, tokenizer_path: str, end_id: int, folder: str | None = None) -> DataFrame:
    """Encode every text, add ``end_id`` to each, and write files in ascending order of ``doc_id``.

    Returns a row per file: ``path``, ``documents``, ``tokens`` and ``start``, the number of ids in all
    files before it.  ``folder`` is any location that pyarrow can open, by default a new one in the
    shared folder.  A NULL text counts as empty; rows without ``doc_id`` are left out.
    """
    folder = folder or new_work_dir(docs.sparkSession, "tokens")
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()

    def write(batches):
        encoder, last, firsts = _encoder(definition), np.array([end_id], "<u4").tobytes(), []

        def documents():
            for batch in batches:
                for k in range(0, batch.num_rows, 500):
                    ids, texts = (c.to_pylist() for c in batch.slice(k, 500).columns)
                    firsts.extend(ids[:1])
                    for doc_id, data in zip(ids, encoder.encode([t or "" for t in texts])):
                        yield doc_id, data + last

        store, place = fs.FileSystem.from_uri(folder)
        store.create_dir(place, recursive=True)
        name = f"{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.zst"
        with store.open_output_stream(f"{place}/{name}", compression=None) as out:
            many, size = write_frames(out, documents())
        if many:
            yield pa.RecordBatch.from_pylist([{"first_id": firsts[0], "path": f"{folder}/{name}", "documents": many, "tokens": size // 4}])

    ranges = (docs.filter("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
              .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    files = materialize(ranges.mapInArrow(write, "first_id long, path string, documents long, tokens long"), "token-files")
    before = Window.orderBy("first_id").rowsBetween(Window.unboundedPreceding, -1)  # over files
    return files.select("path", "documents", "tokens", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))


def read_token_files(files: DataFrame, wanted: Iterable[int] | None = None) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids`` of all documents, or of the wanted ids only.

    ``start`` counts the ids of all documents before; ``ids`` holds little-endian unsigned 32-bit integers.
    """
    wanted = None if wanted is None else set(wanted)

    def read(batches):
        for batch in batches:
            for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                store, place = fs.FileSystem.from_uri(path)
                rows, size = [], 0
                with store.open_input_file(place) as file:
                    for doc_id, before, data in read_frames(file, wanted):
                        rows.append((doc_id, start + before, len(data) // 4, data))
                        size += len(data)
                        if size > READ_AT_ONCE:
                            yield _batch(rows)
                            rows, size = [], 0
                yield _batch(rows)

    each = files.select("path", "start").repartition(max(1, files.count()))
    return each.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(kinds)], ["doc_id", "start", "n_tokens", "ids"])
