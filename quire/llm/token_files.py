"""Token ids of a corpus in flat binary files that can be memory-mapped.

Documents are dealt out in ascending order of their id. Each task writes three
files next to each other: the ids of its documents as unsigned 16-bit or 32-bit
little-endian integers without gaps, the 64-bit offset of each document in that
file, and the 64-bit document ids. The number of ids before each part is the
prefix sum over the parts, one row per part, kept in the returned table of parts.

Every attempt of a task writes files of its own name, and only those of
successful attempts are listed, so retries and lost executors leave no trace in
what is read.

Defined results: a NULL text is an empty one and holds just the end id; NULL ids
come first and read back as NULL; equal ids keep an order fixed by their text.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.llm.arrow_words import WordMemory, chunks, flat, numbers_of_texts
from quire.session import new_run_dir, stored
from quire.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
NULL_ID = np.iinfo(np.int64).min
# First bytes of characters that may be white space outside ASCII.
_WIDE_SPACE_LEADS = (0xC2, 0xE1, 0xE2, 0xE3)


class ByteTokenizer:
    """A byte-level tokenizer that encodes each distinct word once per worker."""

    def __init__(self, definition: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_buffer(definition)
        self.dtype = np.uint16 if self.library.get_vocab_size() <= 2**16 else np.uint32
        self._starts_with_space = np.zeros(self.library.get_vocab_size(), bool)
        self._starts_with_space[[i for name, i in self.library.get_vocab().items() if name.startswith("Ġ")]] = True
        self.memory = WordMemory(self._encode_words, self.dtype)
        ends_word = np.zeros(256, bool)
        ends_word[[*range(0x09, 0x0E), *range(0x1C, 0x21), *_WIDE_SPACE_LEADS]] = True
        self._may_be_space = ends_word

    def _encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of every word in a row, and their number for each word.

        Words of the common form, one space and then visible characters, are encoded
        many at a time; each begins at an id whose text starts with a space.
        """
        plain = np.array([w[:1] == b" " and len(w.split()) == 1 and w.count(b" ") == 1 for w in words])
        common = [w.decode() for w, p in zip(words, plain) if p]
        other = [w.decode() for w, p in zip(words, plain) if not p]
        rows = ["".join(common[k:k + 1000]) for k in range(0, len(common), 1000)]
        joined = np.concatenate([np.zeros(0, self.dtype), *[np.array(e.ids, self.dtype) for e in self._batch(rows)]])
        found = [np.array(e.ids, self.dtype) for e in self._batch(other)]
        starts = np.flatnonzero(self._starts_with_space[joined])
        lengths = np.zeros(len(words), np.int64)
        lengths[plain] = np.diff(np.append(starts, len(joined)))
        lengths[~plain] = [len(ids) for ids in found]
        values = np.empty(lengths.sum(), self.dtype)
        from_common = np.repeat(plain, lengths)
        values[from_common] = joined
        values[~from_common] = np.concatenate([np.zeros(0, self.dtype), *found])
        return values, lengths

    def _batch(self, texts: list[str]) -> list:
        return self.library.encode_batch_fast(texts, add_special_tokens=False)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row and where each text's begin.

        The tokenizer always splits before a space that a visible character
        follows, so the text is cut there and the words are encoded apart.
        """
        data, ends = flat(texts)
        begins_word = data == 0x20
        begins_word[:-1] &= ~self._may_be_space[data[1:]]
        begins_word[-1:] = False
        return numbers_of_texts(self.memory, data, ends, begins_word)


@lru_cache(maxsize=2)
def tokenizer(definition: bytes) -> ByteTokenizer:
    return ByteTokenizer(definition)


def read_tokenizer(file: str | None = None) -> bytes:
    """A tokenizer file's content; by default the one in the folder ``TOKENIZER_DIR`` names."""
    return Path(file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)).read_bytes()


def _file_system(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri if "://" in uri or uri.startswith("file:") else f"file://{os.path.abspath(uri)}")


def write_token_files(docs: DataFrame, folder: str, definition: bytes, end_id: int = END_ID,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write the corpus into ``folder`` and return its table of parts.

    ``(part, name, width, documents, tokens, base)``: the files' common name, the
    bytes of an id, the numbers of documents and ids, and the ids in earlier parts.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        own, part = tokenizer(definition), TaskContext.get().partitionId()
        storage, root = _file_system(folder)
        storage.create_dir(root, recursive=True)
        name, tokens, documents = f"{part:06d}-{uuid.uuid4().hex}", 0, 0
        with (storage.open_output_stream(f"{root}/{name}.ids") as ids_file,
              storage.open_output_stream(f"{root}/{name}.offsets") as offsets_file,
              storage.open_output_stream(f"{root}/{name}.documents") as documents_file):
            for batch in batches:
                for piece in chunks(batch, 1):
                    ids, bounds = own.encode(piece.column(1))
                    ids = np.insert(ids, bounds[1:], end_id)
                    bounds = bounds + np.arange(len(bounds))
                    ids_file.write(ids.astype(own.dtype).tobytes())
                    offsets_file.write((tokens + bounds[:-1]).astype("<i8").tobytes())
                    documents_file.write(piece.column(0).fill_null(NULL_ID).to_numpy(zero_copy_only=False).astype("<i8").tobytes())
                    tokens, documents = tokens + len(ids), documents + len(piece)
            offsets_file.write(np.array([tokens], "<i8").tobytes())
        yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int64()), "name": [name],
                                          "width": pa.array([np.dtype(own.dtype).itemsize], pa.int32()),
                                          "documents": pa.array([documents], pa.int64()), "tokens": pa.array([tokens], pa.int64())})

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    ordered = rows.repartitionByRange("id", F.xxhash64("text")).sortWithinPartitions("id", F.xxhash64("text"))
    parts = stored(ordered.mapInArrow(write, "part long, name string, width int, documents long, tokens long"), "token_parts")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return parts.withColumn("base", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def _mapped(storage: fs.FileSystem, path: str, dtype: str) -> np.ndarray:
    """A file as an array: memory-mapped where it lies on a mounted disk, else read."""
    if not storage.get_file_info(path).size:
        return np.zeros(0, dtype)
    if isinstance(storage, fs.LocalFileSystem):
        return np.memmap(path, dtype, "r")
    with storage.open_input_file(path) as file:
        return np.frombuffer(file.read(), dtype)


def read_token_files(parts: DataFrame, folder: str, id_col: str = "doc_id") -> DataFrame:
    """``(id, start, n_tokens, ids_crc32)`` per document, read back from the files."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, root = _file_system(folder)
        for row in (row for batch in batches for row in batch.to_pylist()):
            ids = _mapped(storage, f"{root}/{row['name']}.ids", f"<u{row['width']}")
            offsets = _mapped(storage, f"{root}/{row['name']}.offsets", "<i8")
            documents = _mapped(storage, f"{root}/{row['name']}.documents", "<i8")
            for first in range(0, len(documents), 10_000):
                edges = offsets[first: first + 10_001]
                sums = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(edges[:-1].tolist(), edges[1:].tolist())]
                some = documents[first: first + 10_000]
                yield pa.RecordBatch.from_pydict({
                    "id": pa.array(some, pa.int64(), mask=np.asarray(some == NULL_ID)), "start": pa.array(row["base"] + edges[:-1], pa.int64()),
                    "n_tokens": pa.array(np.diff(edges), pa.int64()), "ids_crc32": pa.array(sums, pa.int64())})

    spread = parts.select("part", "name", "width", "base").repartition(max(1, parts.count()), "part")
    return (spread.mapInArrow(read, "id long, start long, n_tokens long, ids_crc32 long").withColumnRenamed("id", id_col))


def token_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents table as token files and read every document back."""
    folder = new_run_dir(spark, "token_files")
    return read_token_files(write_token_files(read_table(spark, data_dir, "documents"), folder, read_tokenizer()), folder)
