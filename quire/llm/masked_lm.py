"""Language-model scoring by masked pseudo-likelihood.

A small network predicts every word of a document from the two words on each side
of it. The document's score is the sum of the log probabilities that the network
gives to the words that are there; texts unlike the corpus score low per word.

The vocabulary has a number of entries that grows with the number of distinct
words. Frequent words have an entry each; all others share the rest by their hash,
and a word's probability within its entry is its share of the entry's occurrences
in the corpus. So every word is scored as itself, however rare. An entry's number has
a high and a low part, and the network predicts the high part first and the low part
given it, so it compares two short lists of outputs instead of all entries.

The network is trained in numpy on all documents: in each of ``ROUNDS`` rounds every
task starts from the shared parameters, learns from its part of the corpus, and
the results are averaged by Spark, weighted by words read. Training begins at the
frequencies of the entries. Only the average reaches the driver. Counts of the more
common words are sent to all tasks; those of the others are joined by Spark.

Defined results: NULL, empty and wordless texts have no words and a log probability
of 0; missing neighbours at the ends of a text count as blanks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.text import word_hashes
from quire.session import stored
from quire.sources.tables import read_table

LEAST_SIDE = 32
SIDE_GROWTH = 2 / 3  # side for the cube root of the number of distinct words
OWN_ENTRIES = 0.875  # the part of the entries that single words may take
HELD_WORDS = 1 << 18  # words whose counts every task holds
OFFSETS = (-2, -1, 1, 2)
WIDTH = 16
ROUNDS = 2
BATCH = 8192
RATE = 0.1


@dataclass
class Vocabulary:
    """The entry of every word and how often the words and entries occur."""

    side: int
    counts: DataFrame  # (hash, n) of every word
    held: np.ndarray  # hashes of the more common words in ascending order
    entries: np.ndarray  # their entries
    shares: np.ndarray  # the log of their part of their entry's occurrences
    own: int  # entries of single words, which come first
    totals: np.ndarray  # occurrences of every entry

    @classmethod
    def of(cls, docs: DataFrame) -> Vocabulary:
        """The vocabulary of rows with a ``text``."""
        counts = stored(docs.select(F.explode(word_hashes(F.col("text"))).alias("hash")).groupBy("hash")
                        .agg(F.count(F.lit(1)).alias("n")), "word_counts")
        by_count = counts.groupBy("n").agg(F.count(F.lit(1)).alias("words")).toPandas().sort_values("n", ascending=False)
        side = max(LEAST_SIDE, int(np.ceil(SIDE_GROWTH * by_count["words"].sum() ** (1 / 3))))

        def least_count(most_words: float) -> int:
            return int(min(by_count["n"][by_count["words"].cumsum() <= most_words], default=2**62))

        own_count = least_count(OWN_ENTRIES * side**2)
        common = (counts.where(F.col("n") >= min(own_count, least_count(HELD_WORDS))).toPandas()
                  .sort_values(["n", "hash"], ascending=[False, True]))
        hashes, n = common["hash"].to_numpy(np.int64), common["n"].to_numpy(np.int64)
        own = int((n >= own_count).sum())
        shared = (counts.where(F.col("n") < own_count).groupBy(F.pmod("hash", F.lit(side**2 - own)).alias("entry"))
                  .agg(F.sum("n").alias("n")).toPandas())
        totals = np.zeros(side**2, np.int64)
        totals[:own] = n[:own]
        totals[own + shared["entry"].to_numpy(np.int64)] = shared["n"]
        entries = np.where(np.arange(len(n)) < own, np.arange(len(n)), own + hashes % (side**2 - own))
        order = np.argsort(hashes)
        return cls(side, counts, hashes[order], entries[order], np.log(n / totals[entries])[order], own, totals)


class Network:
    """Predicts a word's entry from its neighbours; parameters live in one flat array."""

    def __init__(self, side: int, parameters: np.ndarray):
        self.side, self.parameters = side, parameters.astype(np.float32)
        shapes = self.shapes(side)
        edges = np.cumsum([int(np.prod(s)) for s in shapes.values()])
        for (name, shape), part in zip(shapes.items(), np.split(self.parameters, edges[:-1])):
            setattr(self, name, part.reshape(shape))

    @staticmethod
    def shapes(side: int) -> dict[str, tuple[int, ...]]:
        return {"context": (len(OFFSETS), side**2 + 1, WIDTH), "high": (WIDTH, side), "high_bias": (side,),
                "low": (WIDTH, side), "low_bias": (side, side)}

    @classmethod
    def untrained(cls, totals: np.ndarray) -> Network:
        """Gives every entry its frequency, whatever the neighbours."""
        side = int(np.sqrt(len(totals)))
        size = sum(int(np.prod(s)) for s in cls.shapes(side).values())
        network = cls(side, np.random.default_rng(11).normal(0, 0.1, size))
        n = totals.reshape(side, side) + 0.01
        network.high_bias[:] = np.log(n.sum(1) / n.sum())
        network.low_bias[:] = np.log(n / n.sum(1, keepdims=True))
        return network

    def _forward(self, neighbours: np.ndarray, words: np.ndarray):
        hidden = np.tanh(sum(self.context[k][neighbours[:, k]] for k in range(len(OFFSETS))))
        high, low = words // self.side, words % self.side
        return hidden, [(part, scores - scores.max(1, keepdims=True)) for part, scores in (
            (high, hidden @ self.high + self.high_bias), (low, hidden @ self.low + self.low_bias[high]))]

    def log_probabilities(self, neighbours: np.ndarray, words: np.ndarray) -> np.ndarray:
        rows = np.arange(len(words))
        return sum(scores[rows, part] - np.log(np.exp(scores).sum(1)) for part, scores in self._forward(neighbours, words)[1])

    def learn(self, neighbours: np.ndarray, words: np.ndarray) -> None:
        """One step of gradient ascent on the mean log probability."""
        hidden, outputs = self._forward(neighbours, words)
        rows = np.arange(len(words))
        errors = []
        for part, scores in outputs:
            error = np.exp(scores, out=scores)
            error /= -error.sum(1, keepdims=True)
            error[rows, part] += 1
            errors.append(error)
        back = (errors[0] @ self.high.T + errors[1] @ self.low.T) * (1 - hidden**2)
        step = np.float32(RATE * 10 / len(words))
        self.high += step * (hidden.T @ errors[0])
        self.high_bias += step * errors[0].sum(0)
        self.low += step * (hidden.T @ errors[1])
        chosen, sums, _ = _sums_by_number(outputs[0][0], errors[1])
        self.low_bias[chosen] += step * sums
        for k in range(len(OFFSETS)):
            # Each row moves by its own sum over the root of its count, so rare words learn too.
            at, sums, counts = _sums_by_number(neighbours[:, k], back)
            self.context[k, at] += np.float32(RATE) * sums / np.sqrt(counts, dtype=np.float32)[:, None]


def _sums_by_number(numbers: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct numbers, and the sum and count of the rows of each."""
    order = np.argsort(numbers, kind="stable")
    in_order = numbers[order]
    starts = np.flatnonzero(np.diff(in_order, prepend=-1))
    return in_order[starts], np.add.reduceat(rows[order], starts), np.diff(np.append(starts, len(numbers)))


def examples(column: pa.Array, blank: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(neighbours, words, bounds)`` of a column of entry lists."""
    bounds = column.offsets.to_numpy().astype(np.int64)
    words = column.values.to_numpy(zero_copy_only=False)[bounds[0]: bounds[-1]].astype(np.int64)
    bounds = bounds - bounds[0]
    lengths = np.diff(bounds)
    before = np.arange(len(words)) - np.repeat(bounds[:-1], lengths)
    after = np.repeat(lengths, lengths) - before - 1
    neighbours = np.full((len(words), len(OFFSETS)), blank)
    for k, offset in enumerate(OFFSETS):
        at = np.flatnonzero((after >= offset) if offset > 0 else (before >= -offset))
        neighbours[at, k] = words[at + offset]
    return neighbours, words, bounds


def numbered(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``(row, id, words, shares, rest)`` for rows ``(id, text)``: the entry of every
    word, the summed logs of the words' shares of their entries, and the words whose
    counts are not held, which are taken to occur once."""
    held, entries, shares, own = vocabulary.held, vocabulary.entries, vocabulary.shares, vocabulary.own
    once = -np.log(np.maximum(vocabulary.totals, 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(2)
            bounds = lists.offsets.to_numpy().astype(np.int64)
            values = lists.values.to_numpy(zero_copy_only=False)[bounds[0]: bounds[-1]]
            bounds = bounds - bounds[0]
            numbers = own + values % (len(once) - own)
            logs, rest = once[numbers], np.ones(len(values), bool)
            if len(held):
                at = np.minimum(np.searchsorted(held, values), len(held) - 1)
                rest = held[at] != values
                numbers, logs = np.where(rest, numbers, entries[at]), np.where(rest, logs, shares[at])
            sums = np.diff(np.concatenate(([0.0], np.cumsum(logs)))[bounds])
            edges = np.concatenate(([0], np.cumsum(rest)))[bounds]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(numbers, pa.int32())),
                 pa.array(sums), pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(values[rest]))],
                names=["row", "id", "words", "shares", "rest"])

    kind = docs.schema["id"].dataType.simpleString()
    return (docs.select(F.monotonically_increasing_id().alias("row"), "id", word_hashes(F.col("text")).alias("hashes"))
            .mapInArrow(run, f"row long, id {kind}, words array<int>, shares double, rest array<long>"))


def train(corpus: DataFrame, totals: np.ndarray) -> np.ndarray:
    """Network parameters learnt from the ``words`` of all rows."""
    network = Network.untrained(totals)
    side, parameters = network.side, network.parameters
    for turn in range(ROUNDS):
        def run(batches: Iterator[pa.RecordBatch], start: np.ndarray = parameters) -> Iterator[pa.RecordBatch]:
            own, seen = Network(side, start.copy()), 0
            for batch in batches:
                for first in range(0, len(batch), 1000):
                    neighbours, words, _ = examples(batch.column(0).slice(first, 1000), side**2)
                    for k in range(0, len(words), BATCH):
                        own.learn(neighbours[k:k + BATCH], words[k:k + BATCH])
                    seen += len(words)
            if seen:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(len(start)), pa.int32()), pa.array(own.parameters.astype(np.float64) * seen),
                     pa.array(np.full(len(start), seen), pa.int64())], names=["place", "value", "seen"])

        part = corpus.where(F.pmod(F.xxhash64("words"), F.lit(ROUNDS)) == turn).select("words")
        learnt = (part.mapInArrow(run, "place int, value double, seen long").groupBy("place")
                  .agg((F.sum("value") / F.sum("seen")).alias("value")).toPandas())
        if len(learnt):
            parameters = learnt.sort_values("place")["value"].to_numpy(np.float32)
    return parameters


def pseudo_likelihood(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_words, log_probability, per_word)`` for every document."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    vocabulary = Vocabulary.of(rows)
    corpus = stored(numbered(rows, vocabulary), "word_numbers")
    side, parameters = vocabulary.side, train(corpus, vocabulary.totals)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = Network(side, parameters)
        for batch in batches:
            for first in range(0, len(batch), 1000):
                part = batch.slice(first, 1000)
                neighbours, words, bounds = examples(part.column(2), side**2)
                logs = [network.log_probabilities(neighbours[k:k + BATCH], words[k:k + BATCH]) for k in range(0, len(words), BATCH)]
                sums = np.concatenate(([0.0], np.cumsum(np.concatenate([*logs, np.zeros(0)]), dtype=np.float64)))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(np.diff(bounds), pa.int64()),
                     pa.array(np.diff(sums[bounds]) + part.column(3).to_numpy())],
                    names=["row", "id", "n_words", "log_probability"])

    kind = docs.schema[id_col].dataType.simpleString()
    scored = (corpus.select("row", "id", "words", "shares")
              .mapInArrow(run, f"row long, id {kind}, n_words long, log_probability double"))
    repeated = (corpus.select("row", F.explode("rest").alias("hash")).join(vocabulary.counts.where("n > 1"), "hash")
                .groupBy("row").agg(F.sum(F.log("n")).alias("repeats")))
    return (scored.join(repeated, "row", "left")
            .select("id", "n_words", (F.col("log_probability") + F.coalesce("repeats", F.lit(0.0))).alias("log_probability"))
            .withColumn("per_word", F.try_divide("log_probability", "n_words")).withColumnRenamed("id", id_col))


def pseudo_likelihood_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudo-likelihood of every document under a network trained on all of them."""
    return pseudo_likelihood(read_table(spark, data_dir, "documents"))
