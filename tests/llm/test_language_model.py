"""Language model scores on small corpora that the tests make."""

from __future__ import annotations

import inspect
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from caudal.llm.language_model import score_texts
from caudal.llm.spelling import PORTION_BYTES, TABLE_BITS, Spelled, Speller, first_weights, learn_spelling, portions

SCHEMA = "doc_id long, text string, lang string, score string"


def scores(spark, rows):
    table = spark.createDataFrame(rows, SCHEMA)
    scored, tokens = score_texts(table, F.col("doc_id") % 5 != 1, F.col("lang"))
    return {row.doc_id: row for row in scored.collect()}, tokens


def corpus():
    """Made-up texts in two invented languages that share no word."""
    draw = random.Random(3)
    words = {"x": [a + b for a in ("ba", "be", "bo") for b in ("ka", "ke", "ko", "ku")],
             "y": [a + b for a in ("mi", "mu") for b in ("sti", "stu", "sta", "ste", "sto", "st")]}
    return [(i, " ".join(draw.choices(words[lang], k=40)), lang, "extra") for i in range(200) for lang in ("xy"[i % 2],)]


def test_base_score_counts_words(spark):
    rows = [(0, "A b\x0bb", "x", ""), (1, "a C", "x", ""), (2, None, None, ""), (6, "", "x", ""), (5, "É é", "x", "")]
    found, tokens = scores(spark, rows)
    counts = Counter({"a": 1, "b": 2, "É": 1, "é": 1, None: 3})
    assert tokens == 8
    for doc_id, words in {0: ["a", "b", "b"], 1: ["a", "c"], 2: [], 6: [], 5: ["É", "é"]}.items():
        every = [*words, None]
        expected = sum(math.log10((counts[w] + 0.5) / (8 + 0.5 * 6)) for w in every)
        assert found[doc_id].base_score == pytest.approx(expected)
        assert (found[doc_id].n_tokens, found[doc_id].n_known) == (len(every), sum(counts[w] > 0 for w in every))
        assert found[doc_id].score < 0


def test_unseen_texts_score_above_word_counts(spark):
    found, _ = scores(spark, corpus())
    unseen = [row for i, row in found.items() if i % 5 == 1]
    # Knowing the language halves the words to choose from, which is worth a bit a word.
    gain = sum(row.score - row.base_score for row in unseen) / sum(row.n_tokens for row in unseen)
    assert gain > 0.8 * math.log10(2)


def test_every_bit_is_predicted_from_the_text_before_it(spark):
    # Made-up texts in which each word tells the next one.
    rows = [(5 * i, "red fox blue jay " * 8, "x", "") for i in range(40)]
    found, _ = scores(spark, [*rows, (1, "red fox blue jay " * 8, "x", ""), (6, "red jay blue fox " * 8, "x", "")])
    assert found[1].base_score == pytest.approx(found[6].base_score)
    assert found[1].score > found[6].score + 5


def test_spelling_prefers_words_like_those_learned(spark):
    words = sorted({word for _, text, _, _ in corpus() for word in text.split()})
    draw = random.Random(9)
    many = sorted({"".join(draw.choices(["ba", "ke", "mi", "sto"], k=4)) for _ in range(250)})
    speller = learn_spelling(spark.createDataFrame([(w.encode(),) for w in words + many], "word binary"))
    like, unlike = speller.log10([b"bakemisto", b"xqzwvjkpd"])
    assert like > unlike + 5
    assert speller.log10([b"x" * 3_000_000])[0] < -1000


def test_one_python_worker_learns_in_each_task(spark):
    workers = spark.sparkContext.accumulator(0)

    def prepare(batches):
        # The counting step has to pull its input from this one, in the same process.
        names = {frame.function for frame in inspect.stack()}
        workers.add(int("count_halves" in names))
        yield from batches

    learn_spelling(spark.createDataFrame([(b"ab",)], "word binary").coalesce(1), prepare)
    assert workers.value == 1


def test_long_batches_are_worked_on_in_portions():
    sizes = [PORTION_BYTES // 2, 0, PORTION_BYTES // 4, PORTION_BYTES * 2, 1, 0]
    batch = pa.RecordBatch.from_arrays([pa.array([b"x" * n for n in sizes], pa.binary())], ["word"])
    parts = [[len(word) for word in part["word"].to_pylist()] for part in portions(batch, "word")]
    assert sum(parts, []) == sizes and len(parts) == 2
    assert list(portions(batch.slice(0, 0), "word")) == []


def test_chances_of_the_first_byte_sum_to_one():
    speller = Speller(np.random.default_rng(1).normal(size=1 << TABLE_BITS), first_weights())
    total = 0.0
    for byte in range(256):
        chance = 1.0
        for bit, values, slots in Spelled([bytes([byte])]).bits(0, 1):
            mixed = sum(speller.odds[slot[0]] * speller.weights[0, bit, order] for order, slot in enumerate(slots))
            chance /= 1 + math.exp(-mixed if values[0] else mixed)
        total += chance
    assert total == pytest.approx(1, abs=1e-4)


def test_no_texts_to_learn_from_and_empty_table(spark):
    found, tokens = scores(spark, [(1, "ab", None, ""), (6, "ab", None, "")])
    assert tokens == 0 and found[1].score == pytest.approx(found[6].score) and math.isfinite(found[1].score)
    assert scores(spark, []) == ({}, 0)
