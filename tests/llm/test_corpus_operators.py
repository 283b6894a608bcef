"""Every corpus operator on small texts made up for these tests, odd rows included."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quire.llm import (exact_dedup, licences, masked_lm, near_duplicates, pieces, quality, sharding,
                       token_files, toxicity)

SYLLABLES = "ka lo mi ne ru ta so vi pe du ga hi".split()
CLASHING = "id string, tokens string, node long, class string, _1 long"


def prose(seed: int, n: int = 60) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(SYLLABLES, k=draw.randint(1, 4))) for _ in range(n))


BASE = prose(1)
TEXTS = {0: BASE, 1: BASE.replace(" ", "  \n", 3), 2: BASE + " extra", 3: prose(2), 4: None, 5: "", 6: "short text", 7: prose(3, 30_000),
         8: "▁ é中😀\t<s> <|endoftext|>  x  y ", 9: "a" * 3000, 10: "short text"}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, "x", "y", 1, "z", None) for k, t in TEXTS.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, " + CLASHING)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(k, k % 2, k % 2) for k in range(7)] + [(8, None, None)], "doc_id long, quality int, toxic int")


def test_exact_groups_equal_brute_force(spark):
    draw = random.Random(4)
    texts = ["".join(draw.choices("ab \t\n\u00a0", k=draw.randint(0, 4))) for _ in range(2000)] + [None]
    spaced = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in texts]
    got = exact_dedup.exact_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert len(got) == len(texts)
    for r in got:
        text = spaced[r.doc_id]
        assert (r.keep_id, r.group_size, r.kept) == (spaced.index(text), spaced.count(text), spaced.index(text) == r.doc_id)
        assert r.text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_exact_groups(docs):
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_dedup.exact_groups(docs).collect()}
    assert got == {**{k: (k, 1, True) for k in TEXTS}, 0: (0, 2, True), 1: (0, 2, False), 4: (4, 2, True), 5: (4, 2, False), 6: (6, 2, True), 10: (6, 2, False)}
    left = exact_dedup.without_exact_duplicates(docs.union(docs))
    assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == sorted(TEXTS.keys() - {1, 5, 10})
    assert exact_dedup.exact_groups(docs.limit(0)).count() == 0


def test_near_duplicates(docs):
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert got == {**{k: k for k in TEXTS}, 1: 0, 2: 0, 10: 6}
    left = near_duplicates.without_near_duplicates(docs)
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == TEXTS.keys() - {1, 2, 10}


def test_near_duplicates_are_dropped_by_text_and_id(spark):
    rows = [(0, BASE), (1, BASE + " extra"), (1, prose(2)), (None, prose(5)), (None, prose(5) + " extra"), (None, prose(5))]
    left = near_duplicates.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(left) == 3 and {(0, BASE), (1, prose(2))} < {tuple(r) for r in left}


def test_near_duplicates_count_every_similar_text(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 16)
    draw, texts = random.Random(6), []
    for k in range(90):
        words = prose(50, 150).split()
        for at in draw.sample(range(150), k % 4):
            words[at] = f"other{k}"
        texts.append(" ".join(words + [f"end{k}"]))
    sets = [{tuple(t.split()[k:k + 5]) for k in range(len(t.split()) - 4)} for t in texts]
    want = {k: sum(len(a & b) >= 0.8 * len(a | b) for b in sets) - 1 for k, a in enumerate(sets)}
    rows = spark.createDataFrame(list(enumerate(texts)) + [(1000, texts[0])], "doc_id long, text string")
    got = {r.doc_id: (r.class_id, r.links) for r in near_duplicates.near_duplicate_groups(rows).collect()}
    assert got == {k: (0, n) for k, n in [*want.items(), (1000, want[0])]} and len(set(want.values())) > 1


def test_near_duplicates_in_crowded_buckets_with_repeated_rows(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "CROWDED", 1)
    draw, texts = random.Random(7), []
    for pair in range(40):
        base = prose(60, 200).split()
        base[draw.randrange(200)] = f"pair{pair}"
        for side in "ab":
            words = base[:]
            for at in draw.sample(range(200), 2):
                words[at] = f"{side}{pair}"
            texts.append(" ".join(words))
    sets = [{tuple(t.split()[k:k + 5]) for k in range(196)} for t in texts]
    similar = [[j for j, b in enumerate(sets) if len(a & b) >= 0.8 * len(a | b)] for a in sets]
    want = list(range(len(texts)))
    for _ in texts:
        want = [min(want[j] for j in near) for near in similar]
    rows = spark.createDataFrame(list(enumerate(texts)) * 4, "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_groups(rows).collect()}
    assert got == dict(enumerate(want)) and len(set(want)) > 5


def test_shards_are_even_and_stable(docs):
    names = [f"s{k}" for k in range(10)]
    table = sharding.lookup_table(names, 1009)
    counts = np.bincount(table)
    assert counts.max() - counts.min() <= 1
    fewer = sharding.lookup_table(names[:-1], 1009)
    assert np.mean([a != b for a, b in zip(table, fewer) if a != 9]) < 0.2
    assert {r.doc_id for r in sharding.assign_shards(docs, names).collect()} == TEXTS.keys()


def test_licences_are_inherited_from_the_nearest_folder(spark):
    files = [("a/LICENSE", "Released under the MIT License."), ("a/b/x.py", "pass"), ("a/b/c/COPYING", "All rights reserved."),
             ("a/b/c/d/y.py", ""), ("a/z.py", "# Licensed under the Apache License, Version 2.0\npass"), ("q/w.py", None), (None, "text")]
    got = {r.path: (r.licence, r.origin) for r in licences.scan_licences(spark.createDataFrame(files, "path string, text string")).collect()}
    assert got == {"a/LICENSE": ("MIT", "own"), "a/b/x.py": ("MIT", "inherited"), "a/b/c/COPYING": ("Proprietary", "own"),
                   "a/b/c/d/y.py": ("Proprietary", "inherited"), "a/z.py": ("Apache-2.0", "own"), "q/w.py": (None, "none"), None: (None, "none")}


def test_common_words_around_a_licence_weigh_little(spark):
    files = [(f"n/{k}.txt", f"Notes for all of Acme Corp\nCopyright 2021, part {k}") for k in range(300)]
    files.append(("m/x.py", "Copyright 2021 Acme Corp. All rights reserved."))
    got = {r.path: r.licence for r in licences.scan_licences(spark.createDataFrame(files, "path string, text string")).collect()}
    assert got.pop("m/x.py") == "Proprietary" and set(got.values()) == {None}


def test_language_model_prefers_text_in_order(spark):
    line = "one two three four five six seven eight nine ten".split()
    mixed = random.Random(3).sample(line, len(line))
    rows = [(k, " ".join(line * 20)) for k in range(300)] + [(1000, " ".join(mixed * 20)), (1001, None)]
    got = {r.doc_id: r for r in masked_lm.pseudo_likelihood(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[0].per_word > got[1000].per_word + 0.5
    assert (got[1001].n_words, got[1001].log_probability, got[1001].per_word) == (0, 0.0, None)


def test_language_model_scores_rare_words_as_themselves(spark, monkeypatch):
    draw = random.Random(4)
    rows = [(k, " ".join(f"word{draw.randrange(3000)}" for _ in range(100))) for k in range(400)]
    rows.append((1000, " ".join(f"gibber{k}" for k in range(100))))  # made-up words that no other text holds
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.per_word for r in masked_lm.pseudo_likelihood(table).collect()}
    assert got[1000] < min(got[k] for k in range(400)) - 1
    monkeypatch.setattr(masked_lm, "HELD_WORDS", 100)
    joined = {r.doc_id: r.per_word for r in masked_lm.pseudo_likelihood(table).collect()}
    assert joined == pytest.approx(got, abs=0.01)
    many = spark.range(1).select(F.lit(1).alias("id"), F.expr("concat_ws(' ', transform(sequence(1, 200000), k -> concat('w', k)))").alias("text"))
    assert masked_lm.Vocabulary.of(many).side > masked_lm.Vocabulary.of(table).side


def test_pieces_equal_the_library(docs):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_proto=pieces.read_model())
    for r in pieces.encoded(docs, pieces.read_model()).collect():
        want = library.encode(TEXTS[r.doc_id] or "", add_bos=True, add_eos=True)
        assert r.ids == want and r.decoded == library.decode(want)


def test_token_files_round_trip(docs, tmp_path):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE))
    parts = token_files.write_token_files(docs, str(tmp_path), token_files.read_tokenizer())
    got, start = {r.doc_id: r for r in token_files.read_token_files(parts, str(tmp_path)).collect()}, 0
    for k in sorted(TEXTS):
        ids = library.encode(TEXTS[k] or "", add_special_tokens=False).ids + [2]
        assert (got[k].start, got[k].n_tokens, got[k].ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_quality_tells_prose_from_junk(spark, docs, labels):
    rows = [(k, prose(k) if k % 2 else " ".join(["WORD!!"] * (20 + k))) for k in range(200)]
    known = spark.createDataFrame([(k, k % 2) for k in range(200)], "doc_id long, quality int")
    got = quality.quality_scores(spark.createDataFrame(rows, "doc_id long, text string"), known).where("held_out").collect()
    assert np.mean([r.predicted == r.doc_id % 2 for r in got]) > 0.95
    assert all(0 <= r.score <= 1 for r in quality.quality_scores(docs, labels).collect())


def test_toxicity_finds_insults_with_inserted_letters(spark, docs, labels):
    insults = ["blorfax", "zwickten", "gromphul"]  # invented insults
    rows = [(k, prose(k) + (f" {insults[k % 3]} {insults[(k + 1) % 3]}." if k % 4 == 0 else ".")) for k in range(400)]
    rows += [(1000, prose(1000) + " blor-fax zwicckten"), (1001, prose(1001))]
    known = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(400)], "doc_id long, toxic int")
    got = {r.doc_id: r for r in toxicity.toxicity_scores(spark.createDataFrame(rows, "doc_id long, text string"), known).collect()}
    assert np.mean([got[k].predicted == (k % 4 == 0) for k in range(400) if got[k].held_out]) > 0.95
    assert got[1000].predicted == 1 and got[1001].predicted == 0
    assert toxicity.toxicity_scores(docs, labels).count() == len(TEXTS)


def test_toxicity_learns_many_rare_insults(spark):
    draw = random.Random(8)
    insults = ["".join(draw.choices("bcfgjqwxyz", k=8)) for _ in range(100)]  # invented insults
    rows = [(k, prose(k, 30) + (f" {insults[k // 4 % 100]}." if k % 4 == 0 else ".")) for k in range(6000)]
    known = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(6000)], "doc_id long, toxic int")
    got = toxicity.toxicity_scores(spark.createDataFrame(rows, "doc_id long, text string"), known).where("held_out").collect()
    assert np.mean([r.predicted == (r.doc_id % 4 == 0) for r in got]) > 0.95


def test_pipeline_stages_keep_the_columns(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = corpus_pipeline.stored(stage(spark, docs, sf001), "pipeline_test")
        assert left.columns == columns and 0 < left.count() <= docs.count(), name
        docs = left
    assert corpus_pipeline.encode_pieces(spark, docs, sf001).count() == docs.count()
