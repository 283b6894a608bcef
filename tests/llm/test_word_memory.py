"""What encoding takes from a worker's memory does not grow with the texts."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa

from quire.llm import arrow_words, pieces


def made_up_texts(seed: int, size: int) -> pa.RecordBatch:
    draw = random.Random(seed)
    words = ["".join(draw.choices("abcdefghijklmnop", k=draw.randint(2, 12))) for _ in range(size // 40)]
    texts = [" ".join(draw.choices(words, k=200)) for _ in range(size // 1600)]
    return pa.record_batch({"id": pa.array(range(len(texts))), "text": pa.array(texts)})


def test_chunks_keep_encoding_within_memory():
    codec = pieces.PieceCodec(pieces.read_model())
    codec.encode(pa.array(["warm up"]))
    batch = made_up_texts(1, 8 << 20)
    tracemalloc.start()
    try:
        for part in arrow_words.chunks(batch, 1):
            assert part.column(1).nbytes < 2 * arrow_words.CHUNK_BYTES
            ids, bounds = codec.encode(part.column(1))
            assert codec.decode(ids, bounds) == [t.encode() for t in part.column(1).to_pylist()]
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 192 << 20, peak


def test_memory_is_bounded_by_bytes_and_results_stay_the_same():
    seen = []

    def lengths_of(words):
        seen.extend(words)
        return np.array([len(w) for w in words]), np.ones(len(words), np.int64)

    memory = arrow_words.WordMemory(lengths_of, np.int64, limit=50_000)
    for start in range(0, 3000, 100):
        words = [b"x" * (k % 50 + 1) + str(k).encode() for k in range(start, start + 100)] + [b"common"]
        values, starts, lengths = memory.look_up(words)
        assert values[starts].tolist() == [len(w) for w in words] and (lengths == 1).all()
        assert memory.letters + memory.values.nbytes + arrow_words.WORD_OVERHEAD * len(memory.slots) < 100_000
    assert 1 < seen.count(b"common") < 30
