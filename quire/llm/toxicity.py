"""Toxicity classifier: a subsequence string kernel, Nyström landmarks and an SVM.

Two words are alike when they share subsequences of four letters; letters that
lie further apart count less, and a gap may skip a few letters. So an insult with
inserted, doubled or missing characters stays close to the plain one. Marks
inside a word are skipped, digits that stand for letters are read as letters, and
letters spelled out one by one are read as one word.

Training reads the sentences of labelled documents. A word is taken as an insult
when most documents that hold it are toxic, and so many that chance would not give
one such word among all. It is taken as harmless when it occurs in others and is
not mostly in toxic ones; insults are also shown with an inserted letter. A linear support vector
machine is trained on their similarities to landmark words. Since every
similarity is a sum over shared subsequences, the trained machine folds into one
table with a weight per subsequence, and scoring a word is a few look-ups.

A document's score depends on its two most insulting words, over its whole text, and
is calibrated on the training documents.

Defined results: NULL, empty and wordless texts score low; labels that are NULL or
not 0 or 1 are ignored; without labelled toxic documents every score is 0.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.arrow_words import WordMemory, chunks, cut, flat
from quire.session import stored
from quire.sources.tables import read_table

LETTERS = 32
EDGE = LETTERS - 1
REACH = 5  # a subsequence spans at most this many letters after its first
DECAY = 0.7
PENALTY = 1e-4
LANDMARKS = 512
MAX_TRAINING_DOCUMENTS = 20_000
MAX_TRAINING_WORDS = 40_000
WORDS_PER_ROUND = 5_000
MIN_DOCUMENTS = 5
MIN_TOXIC_SHARE = 0.7
LONGEST_WORD = 64
LOWEST = -2.0
STANDS_FOR = str.maketrans("013457@", "oieasta")
SPELLED_OUT = r"(?:^|[\s])(?:\w[\s.*_-]){3,}\w(?:$|[\s.,!?])"


def _letter_table() -> np.ndarray:
    """The number of each character below U+10000, and -1 for marks to skip."""
    table = np.full(0x10000, -1, np.int64)
    for point in range(0x10000):
        small = chr(point).lower().translate(STANDS_FOR)[0]
        if small.isalpha():
            table[point] = ord(small) - 97 if "a" <= small <= "z" else 26 + ord(small) % 5
    return table


LETTER_OF = _letter_table()


def letters(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The letters of all words in a row as numbers below ``LETTERS``, each word
    between two edges, and the number of each word's."""
    points = np.frombuffer(" ".join(["", *words, ""]).encode("utf-32-le", "replace"), np.uint32)
    numbers = np.where(points == 0x20, EDGE, LETTER_OF[np.minimum(points, 0xFFFF)])
    numbers = numbers[numbers >= 0]
    edges = np.flatnonzero(numbers == EDGE)
    numbers = np.insert(numbers, edges[1:-1], EDGE)
    return numbers, np.diff(edges) + 1


def subsequences(row: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """All subsequences of four letters within ``REACH``, by their gaps: where they
    start in the row of all words' letters, their numbers and their weight."""
    left = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(row))
    for last in range(3, REACH + 1):
        starts = np.flatnonzero(left > last)
        ends = row[starts] * LETTERS**3 + row[starts + last]
        for second in range(1, last - 1):
            with_second = ends + row[starts + second] * LETTERS**2
            for third in range(second + 1, last):
                yield starts, with_second + row[starts + third] * LETTERS, DECAY**last


def subsequence_sums(words: list[str], table: np.ndarray, places: np.ndarray | None = None) -> np.ndarray:
    """For each word, the decayed sum of the table's rows over its subsequences,
    scaled so that long words don't outweigh short ones.

    ``places`` gives the row of each subsequence when the table holds just some.
    """
    row, lengths = letters(words)
    sums = np.zeros((len(row), *table.shape[1:]), np.float32)
    norm = np.zeros(len(sums), np.float32)
    for starts, numbers, weight in subsequences(row, lengths):
        sums[starts] += np.float32(weight) * table[numbers if places is None else places[numbers]]
        norm[starts] += weight**2
    first = np.cumsum(lengths) - lengths
    scale = np.sqrt(np.add.reduceat(norm, first)) + 1e-6
    return np.add.reduceat(sums, first) / (scale if table.ndim == 1 else scale[:, None])


def landmark_table(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A row per subsequence of the landmarks with its weight in each, and the rows'
    places by subsequence number; row 0 is for all others."""
    row, lengths = letters(words)
    word = np.repeat(np.arange(len(words)), lengths)
    found = [(word[starts], numbers, np.full(len(starts), weight)) for starts, numbers, weight in subsequences(row, lengths)]
    owners, numbers, weights = map(np.concatenate, zip(*found))
    known, rows = np.unique(numbers, return_inverse=True)
    table = np.zeros((len(known) + 1, len(words)), np.float32)
    np.add.at(table, (rows + 1, owners), weights)
    table /= (np.sqrt(np.bincount(owners, weights**2, len(words))) + 1e-6).astype(np.float32)
    places = np.zeros(LETTERS**4, np.int32)
    places[known] = np.arange(1, len(known) + 1)
    return table, places


def train_svm(x: np.ndarray, y: np.ndarray, steps: int = 30, penalty: float = PENALTY) -> tuple[np.ndarray, float]:
    """Linear SVM with squared hinge loss and balanced classes, by Newton steps."""
    x = np.column_stack((x, np.ones(len(x))))
    share = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y < 0).sum()))
    w = np.zeros(x.shape[1])
    ridge = penalty * np.eye(len(w))
    for _ in range(steps):
        wrong = y * (x @ w) < 1
        weighted = x[wrong] * share[wrong, None]
        new = np.linalg.solve(ridge + weighted.T @ x[wrong], weighted.T @ y[wrong])
        if np.allclose(new, w, atol=1e-8):
            break
        w = new
    return w[:-1], w[-1]


def with_insertions(words: list[str]) -> list[str]:
    """Each word twice more, with a letter that doesn't belong inserted somewhere inside."""
    draw = np.random.default_rng(5)
    at = draw.random((len(words), 2))
    extra = draw.integers(97, 123, at.shape)
    return [w[:k] + chr(c) + w[k:] for w, places, letters_ in zip(words, at, extra)
            for k, c in zip((1 + places * (len(w) - 1)).astype(int), letters_)]


@dataclass
class WordModel:
    """Weight per subsequence and the offset of the decision."""

    table: np.ndarray
    offset: float

    @classmethod
    def train(cls, insults: list[str], harmless: list[str]) -> WordModel:
        """Train on the more frequent harmless words, then again with those of the
        rest that the first machine comes closest to taking for insults."""
        insults = insults + with_insertions(insults)
        some, rest = harmless[:WORDS_PER_ROUND], harmless[WORDS_PER_ROUND:]
        model = cls._train(insults, some, some)
        if rest:
            scores = model.score_words([w.encode() for w in rest])[0]
            hardest = [rest[k] for k in np.argsort(-scores, kind="stable")[:WORDS_PER_ROUND]]
            model = cls._train(insults, some + hardest, [w for pair in zip(hardest, some) for w in pair])
        return model

    @classmethod
    def _train(cls, insults: list[str], harmless: list[str], typical: list[str]) -> WordModel:
        landmarks = insults[:LANDMARKS // 2]
        landmarks = landmarks + typical[:LANDMARKS - len(landmarks)]
        columns, places = landmark_table(landmarks)
        kernel = subsequence_sums(landmarks, columns, places).astype(float)
        values, vectors = np.linalg.eigh((kernel + kernel.T) / 2)
        use = values > 1e-4 * values.max()
        to_features = vectors[:, use] / np.sqrt(values[use])
        words = insults + harmless
        features = np.concatenate([subsequence_sums(words[k:k + 200], columns, places) @ to_features
                                   for k in range(0, len(words), 200)])
        weights, offset = train_svm(features, np.repeat([1.0, -1.0], [len(insults), len(harmless)]))
        return cls((columns @ (to_features @ weights)).astype(np.float32)[places], float(offset))

    def score_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The decision value of each word; long ones count by their worst part."""
        texts = [w.decode("utf-8", "replace").strip().replace(" ", "") for w in words]
        out = subsequence_sums([t[:LONGEST_WORD] for t in texts], self.table)
        for k in (k for k, t in enumerate(texts) if len(t) > LONGEST_WORD):
            out[k] = subsequence_sums([texts[k][a:a + LONGEST_WORD] for a in range(0, len(texts[k]), LONGEST_WORD // 2)], self.table).max()
        return np.maximum(out + self.offset, LOWEST), np.ones(len(words), np.int64)


def top_two(memory: WordMemory, texts: pa.Array) -> np.ndarray:
    """The two highest decision values among the words of each text."""
    texts = texts.cast(pa.large_string()).fill_null("")
    spelled = np.flatnonzero(pc.match_substring_regex(texts, SPELLED_OUT.replace(r"\w", r"\pL")).to_numpy(zero_copy_only=False))
    data, ends = flat(texts)
    space = np.isin(data, np.frombuffer(b" \t\n\r", np.uint8))
    words, order, first = cut(data, ends, space)
    values, starts, _ = memory.look_up(words)
    values = np.append(values[starts][order], LOWEST).astype(np.float64)
    best = np.full((len(texts), 2), LOWEST)
    filled = np.flatnonzero(np.diff(first))
    if len(filled):
        edges = first[filled]
        best[filled, 0] = np.maximum.reduceat(values[:-1], edges)
        owner = np.repeat(np.arange(len(filled)), np.diff(np.append(edges, len(order))))
        at_top = np.flatnonzero(values[:-1] == best[filled, 0][owner])
        _, once = np.unique(owner[at_top], return_index=True)
        values[at_top[once]] = LOWEST
        best[filled, 1] = np.maximum.reduceat(values[:-1], edges)
    for k in spelled:
        runs = [re.sub(r"\W", "", m).encode() for m in re.findall(SPELLED_OUT, texts[k].as_py())]
        if runs:
            values, starts, _ = memory.look_up(runs)
            best[k] = np.sort([*best[k], *values[starts]])[:-3:-1]
    return best


def top_words(docs: DataFrame, model: WordModel) -> DataFrame:
    """``(id, first, second)``: the decision values of each document's worst two words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = WordMemory(model.score_words, np.float32)
        for batch in batches:
            for part in chunks(batch, 1):
                best = top_two(memory, part.column(1))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(best[:, 0]), pa.array(best[:, 1])], names=["id", "first", "second"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.select("id", "text").mapInArrow(run, f"id {kind}, first double, second double")


def held_out(id_col: str) -> Column:
    """A fifth of the ids, fixed by their checksum, never used for training."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(False))


def training_words(docs: DataFrame, known: DataFrame) -> tuple[list[str], list[str]]:
    """Insults and harmless words among the sentences of labelled documents, the
    most frequent first.

    ``known`` has at most ``MAX_TRAINING_DOCUMENTS`` rows ``(id, label)``. A sentence
    that several documents share counts for one of them.
    """
    toxic_share = known.agg(F.avg("label")).first()[0] or 0.0
    sentences = (docs.join(F.broadcast(known), "id")
                 .select("label", "id", F.explode(F.split(F.lower("text"), r"[.!?\n]+")).alias("sentence"))
                 .groupBy("label", "sentence").agg(F.min("id").alias("id")))
    counts = (sentences.select("label", "id", F.explode(F.array_distinct(F.split("sentence", r"[^\p{L}]+"))).alias("word"))
              .where(F.length("word") > 2).distinct().groupBy("word")
              .agg(F.count_if(F.col("label") == 1).alias("toxic"), F.count_if(F.col("label") == 0).alias("clean")))
    counts = stored(counts, "training_words")
    n = F.col("toxic") + F.col("clean")
    mostly_toxic = F.col("toxic") > F.greatest(F.lit(MIN_TOXIC_SHARE), F.lit(toxic_share)) * n
    # Chernoff's bound on the log of the chance that so many of n documents are toxic.
    chance = (F.col("toxic") * F.log(F.lit(toxic_share) * n / F.col("toxic"))
              + F.when(F.col("clean") > 0, F.col("clean") * F.log(F.lit(1 - toxic_share) * n / F.col("clean"))).otherwise(0.0))
    tested = counts.where(n >= MIN_DOCUMENTS).count()
    insult = mostly_toxic & (F.col("toxic") >= MIN_DOCUMENTS) & (chance < -math.log(max(1, tested)))
    insults = counts.where(insult).orderBy(F.desc("toxic"), "word").limit(WORDS_PER_ROUND).toPandas()
    harmless = counts.where(~mostly_toxic & (F.col("clean") > 0)).orderBy(F.desc("clean"), "word").limit(MAX_TRAINING_WORDS).toPandas()
    return insults["word"].tolist(), harmless["word"].tolist()


def calibration(rows: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Logistic regression of the label on the worst two words, by Newton steps."""
    x = np.column_stack((np.clip(rows, -3, 3), np.ones(len(rows))))
    w = np.zeros(3)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w = w + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(3), x.T @ (labels - p) - 1e-2 * w)
    return w


def toxicity_scores(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    label_col: str = "toxic") -> DataFrame:
    """``(id, held_out, score, predicted)`` for every document."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    usable = (labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))
              .where(F.col("label").isin(0, 1) & ~held_out("id")))
    known = stored(usable.orderBy(F.xxhash64("id")).limit(MAX_TRAINING_DOCUMENTS), "training_labels")
    insults, harmless = training_words(rows, known)
    if not insults or not harmless:
        scored = rows.select("id", F.lit(0.0).alias("score"))
    else:
        best = stored(top_words(rows, WordModel.train(insults, harmless)), "worst_words")
        seen = best.join(F.broadcast(known), "id").select("first", "second", "label").toPandas().to_numpy(float)
        w = calibration(seen[:, :2], seen[:, 2]).tolist()
        clipped = [F.greatest(F.least(F.col(c), F.lit(3.0)), F.lit(-3.0)) for c in ("first", "second")]
        scored = best.select("id", (1 / (1 + F.exp(-(clipped[0] * w[0] + clipped[1] * w[1] + w[2])))).alias("score"))
    return (scored.select("id", held_out("id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
            .withColumnRenamed("id", id_col))


def toxicity_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learnt from the labels table."""
    return toxicity_scores(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
