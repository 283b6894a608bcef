"""SentencePiece BPE encoding and decoding in vectorised merge rounds.

The words of a batch lie in one flat array of symbols. In every round the best
ranked neighbouring pair of each word is found with one segmented minimum, its
occurrences are merged from left to right in all words at once, and the array is
compacted, until no word has a pair left. Since no piece of the vocabulary holds
a space after another character, words are independent, and each distinct word
is merged once per worker process.

The ids equal those of the sentencepiece library with begin and end ids and no
sampling; decoding equals its ``decode``. Characters outside the vocabulary
become their UTF-8 bytes. A NULL text is an empty one.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.arrow_words import WordMemory, chunks, flat, gather, numbers_of_texts
from quire.sources.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
NO_PAIR = np.iinfo(np.int32).max


class PieceCodec:
    """The merge table and the byte table of one SentencePiece BPE model."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        library = SentencePieceProcessor(model_proto=model)
        ids = range(library.vocab_size())
        names, scores = library.id_to_piece(list(ids)), np.array(library.get_score(list(ids)))
        kept = [i for i in ids if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i))]
        if any(SPACE in names[i].lstrip(SPACE) for i in kept):
            raise ValueError("a piece of this model spans several words")
        self.begin, self.end = library.bos_id(), library.eos_id()
        self.byte_ids = np.array([library.piece_to_id(f"<0x{b:02X}>") for b in range(256)])

        symbols = {names[i]: i for i in kept}
        for character in {c for i in kept for c in names[i]} - symbols.keys():
            symbols[character] = len(ids) + len(symbols)  # known only as part of longer pieces
        self.vocabulary_size = len(ids)
        self.characters = {ord(s): i for s, i in symbols.items() if len(s) == 1}
        self.character_of = {i: c for c, i in self.characters.items()}
        self.known = np.array(sorted(self.characters))
        self.known_ids = np.array([self.characters[c] for c in self.known])

        rank = np.full(len(ids), NO_PAIR, np.int64)
        rank[kept] = np.argsort(np.argsort(-scores[kept], kind="stable"), kind="stable")
        pairs = [(symbols[a], symbols[b], symbols[s]) for s in (names[i] for i in kept) for k in range(1, len(s))
                 if (a := s[:k]) in symbols and (b := s[k:]) in symbols]
        left, right, merged = np.array(pairs, np.int64).reshape(-1, 3).T
        keys = left << 32 | right
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], rank[merged][order].astype(np.int32)
        self.piece_of_rank = np.empty(len(kept), np.int64)
        self.piece_of_rank[rank[kept]] = kept
        # A merge of a piece may open a better pair only if a better ranked piece extends it.
        self.opens_better = np.zeros(len(ids), bool)
        for part in (left, right):
            inside = part < len(ids)
            self.opens_better[part[inside][rank[merged[inside]] < rank[part[inside]]]] = True

        surface = [bytes([int(names[i][3:5], 16)]) if library.is_byte(i) else b"" if library.is_control(i) else
                   " ⁇ ".encode() if library.is_unknown(i) else names[i].replace(SPACE, " ").encode() for i in ids]
        self.surface = np.frombuffer(b"".join(surface), np.uint8)
        self.surface_lengths = np.array([len(s) for s in surface])
        self.surface_starts = np.concatenate(([0], np.cumsum(self.surface_lengths)[:-1]))
        self.is_byte = np.isin(np.arange(len(ids)), self.byte_ids)
        self.memory = WordMemory(self.encode_words, np.int32)

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where((self.keys[at] == keys) & (left >= 0) & (right >= 0), self.ranks[at], NO_PAIR)

    def _symbols(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Every character of the words as a symbol, or as minus its code point less one."""
        texts = [w.decode("utf-8", "replace") for w in words]
        points = np.frombuffer("".join(texts).encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
        points[points == 0x20] = ord(SPACE)
        at = np.minimum(np.searchsorted(self.known, points), len(self.known) - 1)
        return np.where(self.known[at] == points, self.known_ids[at], -points - 1), np.array([len(t) for t in texts])

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of every word in a row, and their number for each word."""
        symbol, lengths = self._symbols(words)
        word = np.repeat(np.arange(len(words)), lengths)
        rank = np.full(len(symbol), NO_PAIR, np.int64)
        inner = np.flatnonzero(word[1:] == word[:-1])
        rank[inner] = self._pair_ranks(symbol[inner], symbol[inner + 1])
        done_symbols, done_words = [], []
        while len(symbol):
            starts = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
            sizes = np.diff(np.append(starts, len(word)))
            best = np.minimum.reduceat(rank, starts)
            finished = np.repeat(best == NO_PAIR, sizes)
            if finished.any():
                done_symbols.append(symbol[finished])
                done_words.append(word[finished])
                symbol, word, rank = symbol[~finished], word[~finished], rank[~finished]
                if not len(symbol):
                    break
                sizes, best = sizes[best != NO_PAIR], best[best != NO_PAIR]
            at = np.flatnonzero(rank == np.repeat(best, sizes))
            merged = self.piece_of_rank[rank[at]]
            first_of_word = np.concatenate(([True], word[at[1:]] != word[at[:-1]]))
            # In a run of overlapping occurrences every second one is merged.
            run_start = np.concatenate(([True], at[1:] != at[:-1] + 1)) | first_of_word
            in_run = np.arange(len(at)) - np.maximum.accumulate(np.where(run_start, np.arange(len(at)), 0))
            take = np.where(self.opens_better[merged], first_of_word, in_run % 2 == 0)
            at, merged = at[take], merged[take]
            symbol[at] = merged
            keep = np.ones(len(symbol), bool)
            keep[at + 1] = False
            at = (np.cumsum(keep) - 1)[at]
            symbol, word, rank = symbol[keep], word[keep], rank[keep]
            changed = np.concatenate((at, at[at > 0] - 1))
            rank[changed] = NO_PAIR
            changed = changed[changed + 1 < len(word)]
            changed = changed[word[changed] == word[changed + 1]]
            rank[changed] = self._pair_ranks(symbol[changed], symbol[changed + 1])
        if not done_symbols:
            return np.zeros(0, np.int32), np.zeros(len(words), np.int64)
        symbol, word = np.concatenate(done_symbols), np.concatenate(done_words)
        order = np.argsort(word, kind="stable")
        return self._with_bytes(symbol[order], word[order], len(words))

    def _with_bytes(self, symbol: np.ndarray, word: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Replace characters that are no pieces by the ids of their UTF-8 bytes."""
        odd = np.flatnonzero((symbol < 0) | (symbol >= self.vocabulary_size))
        if len(odd):
            spelled = [chr(-s - 1 if s < 0 else self.character_of[s]).encode("utf-8", "replace") for s in symbol[odd].tolist()]
            counts = np.ones(len(symbol), np.int64)
            counts[odd] = [len(s) for s in spelled]
            is_odd = np.zeros(len(symbol), bool)
            is_odd[odd] = True
            symbol, word, is_odd = np.repeat(symbol, counts), np.repeat(word, counts), np.repeat(is_odd, counts)
            symbol[is_odd] = self.byte_ids[np.frombuffer(b"".join(spelled), np.uint8)]
        return symbol, np.bincount(word, minlength=n)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of every text in a row, each between begin and end id, and where each text's begin."""
        texts = pc.replace_substring(texts.cast(pa.large_string()).fill_null(""), SPACE, " ")
        filled = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(
            pa.scalar(" ", pa.large_string()), texts, pa.scalar("", pa.large_string())))
        data, ends = flat(filled)
        space = data == 0x20
        begins_word = space.copy()
        begins_word[1:] &= ~space[:-1]
        ids, bounds = numbers_of_texts(self.memory, data, ends, begins_word)
        n = np.arange(len(bounds) - 1)
        framed = np.empty(len(ids) + 2 * len(n), np.int32)
        inner = np.ones(len(framed), bool)
        inner[bounds[:-1] + 2 * n] = inner[bounds[1:] + 2 * n + 1] = False
        framed[inner] = ids
        framed[bounds[:-1] + 2 * n], framed[bounds[1:] + 2 * n + 1] = self.begin, self.end
        return framed, bounds + 2 * np.arange(len(bounds))

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> list[bytes]:
        """The UTF-8 text of each stretch of ids."""
        lengths = self.surface_lengths[ids]
        data = gather(self.surface, self.surface_starts[ids], lengths).tobytes()
        ends = np.concatenate(([0], np.cumsum(lengths)))[bounds]
        texts = [data[a:b].removeprefix(b" ") for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
        spelled = np.concatenate(([0], np.cumsum(self.is_byte[ids])))[bounds]
        for k in np.flatnonzero(spelled[1:] > spelled[:-1]):
            try:
                texts[k].decode()
            except UnicodeDecodeError:  # each byte that spells no character becomes a replacement mark
                texts[k] = "".join("�" if 0xDC80 <= ord(c) <= 0xDCFF else c
                                   for c in texts[k].decode("utf-8", "surrogateescape")).encode()
        return texts


@lru_cache(maxsize=2)
def codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def read_model(model_file: str | None = None) -> bytes:
    """A model file's content; by default the one in the folder ``TOKENIZER_DIR`` names."""
    return Path(model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)).read_bytes()


def encoded(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, ids, decoded)``: the piece ids of every document and the text they decode to."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(model)
        for batch in batches:
            for part in chunks(batch, 1):
                ids, bounds = own.encode(part.column(1))
                lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32()))
                texts = pa.array(own.decode(ids, bounds), pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays([part.column(0), lists, texts], names=["id", "ids", "decoded"])

    return _per_document(docs, run, "ids array<int>, decoded string", id_col, text_col)


def digests(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_tokens, ids_sha256, decoded_sha256)`` for every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(model)
        for batch in batches:
            for part in chunks(batch, 1):
                ids, bounds = own.encode(part.column(1))
                raw = ids.astype("<u4").tobytes()
                edges = (4 * bounds).tolist()
                of_ids = [hashlib.sha256(raw[a:b]).hexdigest() for a, b in zip(edges, edges[1:])]
                of_texts = [hashlib.sha256(t).hexdigest() for t in own.decode(ids, bounds)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(np.diff(bounds), pa.int64()), pa.array(of_ids, pa.string()),
                     pa.array(of_texts, pa.string())], names=["id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return _per_document(docs, run, "n_tokens long, ids_sha256 string, decoded_sha256 string", id_col, text_col)


def _per_document(docs: DataFrame, run, columns: str, id_col: str, text_col: str) -> DataFrame:
    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(run, f"id {kind}, {columns}").withColumnRenamed("id", id_col))


def piece_digests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document and the text they decode to, as digests."""
    return digests(read_table(spark, data_dir, "documents"), read_model())
