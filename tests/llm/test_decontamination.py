"""Searching benchmark passages in small documents."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from caudal.llm.decontamination import find_benchmark
from caudal.llm.fm_index import FMIndex
from tests.llm import plain

ITEMS = {
    1: "one two three four five", 2: "Three FOUR five six", 3: "alone", 4: "", 5: "two three", 6: "one two three four five"}
DOCUMENTS = {
    1: "Zero one, two three -- four five; six seven", 2: "three four five six three four five six", 3: "", 4: "alone",
    5: "nothing here", 6: "one two x three", 7: "é one two three four", 8: "alone one two three four five alone"}


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 3), max_size=60), st.lists(st.integers(1, 3), min_size=1, max_size=4))
def test_index_finds_every_occurrence(symbols, phrase):
    symbols = np.array([*symbols, 0])
    found, starts = FMIndex(symbols, 4).find(np.array([phrase]))
    want = [i for i in range(len(symbols)) if symbols[i:i + len(phrase)].tolist() == phrase]
    assert sorted(starts.tolist()) == want
    assert not found.any()


@pytest.mark.parametrize("block_chars", [10_000, 20])
def test_whole_benchmark_and_blocks_agree(spark, block_chars):
    documents = spark.createDataFrame(
        [(d, t or None, "own") for d, t in DOCUMENTS.items()], "doc_id long, text string, runs string")
    items = spark.createDataFrame([*ITEMS.items(), (None, "one two"), (9, None)], "item_id long, text string")
    rows = {r["row"]["doc_id"]: r for r in find_benchmark(documents, items, 3, block_chars).collect()}
    for doc, (words, hit, met) in plain.contamination(DOCUMENTS, ITEMS | {None: "one two"}, 3).items():
        row = rows[doc]
        assert row["n_words"] == words
        assert sum(run["last"] - run["first"] for run in row["runs"]) == hit
        assert set(row["items"]) == met - {None}
        assert row["row"]["runs"] == "own"
    assert rows[1]["kept"] == "Zero  seven"
    assert rows[5]["kept"] is None


def test_empty_tables(spark):
    documents = spark.createDataFrame([(1, "one two three")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert find_benchmark(documents, items).first()["runs"] == []
    assert find_benchmark(documents.limit(0), items).count() == 0


@pytest.mark.parametrize("block_chars", [5, 10_000])
def test_items_that_share_an_id_are_listed_once(spark, block_chars):
    items = spark.createDataFrame([(7, "one two three"), (7, "four five six")], "item_id long, text string")
    documents = spark.createDataFrame([(1, "one two three four five six")], "doc_id long, text string")
    assert find_benchmark(documents, items, 3, block_chars).first()["items"] == [7]
