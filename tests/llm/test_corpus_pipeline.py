"""Stages of the corpus job on small tables made for the test."""

from __future__ import annotations

import pytest

import corpus_pipeline

CLEAN = [f"the {word} stands beside the old {word} mill" for word in (
    "red", "tall", "stone", "green", "iron", "quiet", "round", "north", "south", "river", "corn", "paper")]
TOXIC = [f"you {word} blockhead and {word} fool" for word in (
    "utter", "silly", "lazy", "stupid", "rotten", "dull", "sour", "greedy", "nasty", "vile", "mean", "rude")]


def write_tables(spark, folder, labels):
    documents = [(i, text, len(text)) for i, text in enumerate(CLEAN + TOXIC)]
    tables = {
        "documents": (documents, "doc_id long, text string, n_chars long"), "labels": (labels, "doc_id long, toxic int"),
        "benchmark": ([], "item_id long, text string")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return spark.read.parquet(f"{folder}/documents.parquet")


@pytest.mark.parametrize("labels", [[], [(0, 0), (12, 1)], [(i, 1) for i in range(12, 24)], [(i, 0) for i in range(12)]])
def test_no_text_is_rejected_without_a_lexicon(spark, tmp_path, labels):
    documents = write_tables(spark, tmp_path, labels)
    assert corpus_pipeline.drop_toxic(spark, documents, str(tmp_path)).count() == len(CLEAN + TOXIC)


def test_toxic_texts_are_rejected_with_labels_of_both_classes(spark, tmp_path):
    documents = write_tables(spark, tmp_path, [(i, int(i >= 12)) for i in range(24)])
    kept = corpus_pipeline.drop_toxic(spark, documents, str(tmp_path))
    assert {row["text"] for row in kept.collect()} == set(CLEAN)


def test_all_stages_run_with_empty_labels_and_benchmark(spark, tmp_path):
    write_tables(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == len(CLEAN + TOXIC)
