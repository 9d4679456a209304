"""SentencePiece encoding and decoding by vectorised merge rounds.

The distinct words of many texts become one flat array of symbols.  Each round finds the best-ranked
pair of every word, merges its occurrences from the left in all words at once, and compacts the
array; words leave once they have no pair to merge.  The result equals that of the sentencepiece
library for BPE models that don't normalise texts.
"""

from __future__ import annotations

import codecs
import re
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "\u2581"  # stands for a space in pieces
NONE = np.int64(1) << 40  # rank of a pair that doesn't merge
WORDS_KEPT = 400_000  # words whose pieces a task remembers at a time
SYMBOLS_AT_ONCE = 1 << 20

codecs.register_error("each-byte", lambda e: ("\ufffd" * (e.end - e.start), e.end))


class Pieces:
    """The tables of one model, made from its serialised form."""

    def __init__(self, model: bytes):
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = library.vocab_size()
        names = [library.id_to_piece(k) for k in range(size)]
        normal = [k for k in range(size) if not (library.is_byte(k) or library.is_control(k) or library.is_unknown(k) or library.is_unused(k))]
        self.ids = {names[k]: k for k in normal}
        self.bytes = np.array([library.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        scores = {k: library.get_score(k) for k in normal}
        ranks = {s: r for r, s in enumerate(sorted(set(scores.values()), reverse=True))}
        pairs = {}
        for piece, k in self.ids.items():
            for cut in range(1, len(piece)):
                left, right = self.ids.get(piece[:cut]), self.ids.get(piece[cut:])
                if left is not None and right is not None:
                    pairs[left * size + right] = (ranks[scores[k]], k)
        self.size, self.keys = size, np.array(sorted(pairs))
        self.ranks, self.made = np.array([pairs[k] for k in self.keys.tolist()]).T
        # All occurrences of a pair can merge at once if what they make can't merge any sooner.
        own = np.full(size, NONE)
        own[self.made] = self.ranks
        self.alone = np.zeros(size, bool)
        for part in (self.keys // size, self.keys % size):
            self.alone[part[self.ranks <= own[part] * (own[part] < NONE)]] = True
        self.chars = -1 - np.arange(0x110000)  # characters without a piece are negative
        for piece, k in self.ids.items():
            if len(piece) == 1:
                self.chars[ord(piece)] = k
        spaces = max([len(p) for p in self.ids if not p.strip(SPACE)], default=1)
        # Words keep the spaces before them but one; long runs fall into the longest piece from the left.
        self.words = re.compile(rf" ( {{{spaces - 1}}}(?= {{{spaces}}})| *[^ ]*)")
        self.surfaces = [b"" if library.is_control(k) else " \u2047 ".encode() if library.is_unknown(k)
                         else bytes([int(names[k][3:5], 16)]) if library.is_byte(k)
                         else names[k].replace(SPACE, " ").encode() for k in range(size)]
        self.known: dict[str, bytes] = {}

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of each pair and the piece that it makes."""
        key = np.where((left < 0) | (right < 0), -1, left * self.size + right)
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], NONE), self.made[at]

    def merge(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the symbols of all words as far as they go; ``word`` numbers the word of each symbol."""
        done = []
        rank, made = self._pairs(symbols[:-1], symbols[1:])
        rank, made = np.r_[np.where(word[1:] == word[:-1], rank, NONE), NONE], np.r_[made, 0]
        while len(symbols):
            first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            best = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.r_[first, len(word)]))
            over = best == NONE
            if over.any():
                done.append((symbols[over], word[over]))
                symbols, word, rank, made, best = (x[~over] for x in (symbols, word, rank, made, best))
            hits = np.flatnonzero(rank == best)
            if not len(hits):
                break
            leads = np.r_[True, word[hits[1:]] != word[hits[:-1]]]
            begins = np.r_[True, (np.diff(hits) > 1) | leads[1:]]  # of runs of overlapping pairs
            offset = np.arange(len(hits)) - np.flatnonzero(begins)[np.cumsum(begins) - 1]
            hits = hits[(offset % 2 == 0) & (leads | ~self.alone[made[hits]])]
            symbols[hits] = made[hits]
            stay = np.ones(len(symbols), bool)
            stay[hits + 1] = False
            # Only pairs beside a merged symbol are new.
            rank[hits] = rank[hits + 1]
            at = np.cumsum(stay)[hits] - 1
            symbols, word, rank, made = (x[stay] for x in (symbols, word, rank, made))
            for k in (at[at + 1 < len(word)], at[at > 0] - 1):
                new, piece = self._pairs(symbols[k], symbols[k + 1])
                rank[k], made[k] = np.where(word[k] == word[k + 1], new, NONE), piece
        symbols, word = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(word, kind="stable")
        return symbols[order], word[order]

    def _words(self, text: str) -> list[str]:
        """The parts of a text that pieces don't cross, each without the space before it."""
        if not text:
            return []
        return self.words.findall(" " + text) if "  " in text or text[0] == " " else text.split(" ")

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of each word, as bytes."""
        lengths = np.array([len(w) for w in words]) + 1
        groups = (np.cumsum(lengths) - lengths) // SYMBOLS_AT_ONCE
        cuts = [0, *(np.flatnonzero(np.diff(groups)) + 1).tolist(), len(words)]
        for a, b in zip(cuts, cuts[1:]):
            text = SPACE + SPACE.join(words[a:b]).replace(" ", SPACE)
            symbols = self.chars[np.frombuffer(text.encode("utf-32-le"), np.uint32)]
            symbols, word = self.merge(symbols, np.repeat(np.arange(b - a), lengths[a:b]))
            if len(unknown := np.flatnonzero(symbols < 0)):
                parts = [list(chr(-1 - c).encode()) for c in symbols[unknown].tolist()]
                many = np.ones(len(symbols), int)
                many[unknown] = [len(p) for p in parts]
                spread = np.repeat(symbols < 0, many)
                symbols, word = np.repeat(symbols, many), np.repeat(word, many)
                symbols[spread] = self.bytes[[byte for p in parts for byte in p]]
            data, ends = symbols.astype(np.int32).tobytes(), (4 * np.searchsorted(word, np.arange(b - a + 1))).tolist()
            self.known.update(zip(words[a:b], [data[i:j] for i, j in zip(ends, ends[1:])]))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as the bytes of 32-bit integers."""
        words = [self._words(t.replace(SPACE, " ")) for t in texts]
        new = set().union(*words).difference(self.known)
        if len(self.known) + len(new) > WORDS_KEPT:
            self.known = dict(islice(self.known.items(), WORDS_KEPT // 2))  # common words came first
            new = set().union(*words).difference(self.known)
        if new:
            self._learn(list(new))
        return [b"".join(map(self.known.__getitem__, of)) for of in words]

    def decode(self, ids: list[int]) -> str:
        """The text of some ids, without the space that encoding puts first."""
        text = b"".join([self.surfaces[k] for k in ids]).decode("utf-8", "each-byte")
        return text[1:] if ids and self.surfaces[ids[0]][:1] == b" " and text[:1] == " " else text


@lru_cache(maxsize=2)
def _pieces(model: bytes) -> Pieces:
    return Pieces(model)


def _read(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """All rows and columns of ``docs``, then ``ids``: the piece ids of ``text``, without begin or end.

    The driver reads the model file and sends it along.  A NULL text counts as empty and has no ids.
    """
    model, docs = _read(model_path), docs.drop("ids")
    at = docs.columns.index("text")

    def run(batches):
        pieces = _pieces(model)
        for batch in batches:
            for k in range(0, batch.num_rows, 500):
                some = batch.slice(k, 500)
                ids = pieces.encode([t or "" for t in some.column(at).to_pylist()])
                ends = np.cumsum([0, *[len(i) // 4 for i in ids]], dtype=np.int32)
                values = pa.array(np.frombuffer(b"".join(ids), np.int32))
                yield pa.RecordBatch.from_arrays([*some.columns, pa.ListArray.from_arrays(pa.array(ends), values)], [*some.schema.names, "ids"])

    return docs.mapInArrow(run, docs.withColumn("ids", F.array().cast("array<int>")).schema)


def decode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """All rows and columns of ``docs``, then ``decoded``: the text of ``ids`` (NULL: empty)."""
    model, docs = _read(model_path), docs.drop("decoded")
    at = docs.columns.index("ids")

    def run(batches):
        pieces = _pieces(model)
        for batch in batches:
            for k in range(0, batch.num_rows, 500):
                some = batch.slice(k, 500)
                texts = [pieces.decode(ids or []) for ids in some.column(at).to_pylist()]
                yield pa.RecordBatch.from_arrays([*some.columns, pa.array(texts, pa.string())], [*some.schema.names, "decoded"])

    return docs.mapInArrow(run, docs.withColumn("decoded", F.lit("")).schema)
