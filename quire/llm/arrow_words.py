"""Cut an Arrow column of texts into words without copying it, and remember what
was worked out for a word so that repeated words cost a lookup."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20  # working on a text takes some 25 times its size
MEMORY_BYTES = 64 << 20
WORD_OVERHEAD = 160  # bytes that a remembered word takes beside its letters and numbers


def chunks(batch: pa.RecordBatch, text_column: int) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about ``CHUNK_BYTES`` of text, whole documents each."""
    ends = np.cumsum(pc.binary_length(batch.column(text_column)).fill_null(0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(batch):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + CHUNK_BYTES, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text starts and ends."""
    texts = pa.concat_arrays([texts.cast(pa.large_binary()).fill_null(b"")])
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[ends[0]: ends[-1]], ends - ends[0]


def cut(data: np.ndarray, ends: np.ndarray, begins_word: np.ndarray) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Distinct words, the number of each word in turn, and the first word of each text.

    A word begins where ``begins_word`` is true and at the start of every text.
    """
    begins_word[ends[:-1][ends[:-1] < ends[1:]]] = True
    starts = np.flatnonzero(begins_word)
    offsets = np.append(starts, len(data)).astype(np.int64)
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    coded = words.dictionary_encode()
    return coded.dictionary.to_pylist(), coded.indices.to_numpy(), np.searchsorted(starts, ends)


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The stretches ``values[start: start + length]`` one after the other."""
    shift = np.repeat(starts - np.concatenate(([0], np.cumsum(lengths)[:-1])), lengths) if len(starts) else starts
    return values[shift + np.arange(len(shift))]


class WordMemory:
    """A number array per word, worked out once per worker process.

    Starts afresh when it holds about ``limit`` bytes.
    """

    def __init__(self, work_out: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]], dtype, limit: int = MEMORY_BYTES):
        self.work_out, self.dtype, self.limit = work_out, dtype, limit
        self.clear()

    def clear(self) -> None:
        self.slots: dict[bytes, int] = {}
        self.values, self.ends = np.zeros(0, self.dtype), np.zeros(1, np.int64)
        self.letters = 0

    def look_up(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(values, starts, lengths)`` with a start and length for each word."""
        if self.letters + self.values.nbytes + WORD_OVERHEAD * len(self.slots) > self.limit:
            self.clear()
        new = [w for w in words if w not in self.slots]
        if new:
            self.letters += sum(map(len, new))
            values, lengths = self.work_out(new)
            self.slots.update(zip(new, range(len(self.slots), len(self.slots) + len(new))))
            self.values = np.concatenate((self.values, values.astype(self.dtype, copy=False)))
            self.ends = np.concatenate((self.ends, self.ends[-1] + np.cumsum(lengths)))
        at = np.fromiter(map(self.slots.__getitem__, words), np.int64, len(words))
        return self.values, self.ends[at], self.ends[at + 1] - self.ends[at]


def numbers_of_texts(memory: WordMemory, data: np.ndarray, ends: np.ndarray,
                     begins_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all words of each text in order, and where each text's begin and end."""
    words, order, first = cut(data, ends, begins_word)
    values, starts, lengths = memory.look_up(words)
    lengths = lengths[order]
    before = np.concatenate(([0], np.cumsum(lengths)))
    return gather(values, starts[order], lengths), before[first]
