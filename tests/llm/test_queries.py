"""Corpus jobs over the small test tables, against slow and obvious versions."""

from __future__ import annotations

import os

import pytest
import sentencepiece
from pyspark.sql import functions as F

from caudal.llm import queries
from tests.llm import plain


@pytest.fixture(scope="module")
def documents(spark, small):
    rows = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text").collect()
    return {row["doc_id"]: row["text"] or "" for row in rows}


def results(frame):
    rows = [row.asDict() for row in frame.collect()]
    return {row["doc_id"]: row for row in rows}


def test_line_dedup(spark, small, documents):
    found = results(queries.line_dedup(spark, small))
    want = plain.dedup_lines(documents)
    assert {d: (r["n_lines"], r["n_dropped"], r["kept_sha256"]) for d, r in found.items()} == {
        d: (n, dropped, plain.sha(kept)) for d, (n, dropped, kept) in want.items()}


def test_secret_scan(spark, small, documents):
    found = results(queries.secret_scan(spark, small))
    assert len(found) == len(documents)
    for doc, text in documents.items():
        base = plain.base_secrets(text)
        listed = ",".join(f"{kind}:{start}:{end}" for kind, start, end in base)
        assert found[doc]["base_sha256"] == plain.sha(listed)
        assert found[doc]["n_hex"] == sum(kind == "hex" for kind, _, _ in base)
        assert set(listed.split(",")) - {""} <= set(found[doc]["spans"].split(","))


def test_near_duplicates(spark, small, documents):
    found = results(queries.near_duplicates(spark, small))
    codes = {doc: plain.simhash(text, 3) for doc, text in documents.items()}
    assert {d: r["fingerprint"] for d, r in found.items()} == {d: f"{c:016x}" for d, c in codes.items()}
    assert {d: r["component_id"] for d, r in found.items()} == plain.components(codes, 2)


def test_contamination(spark, small, documents):
    found = results(queries.benchmark_contamination(spark, small))
    items = {r["item_id"]: r["text"] for r in spark.read.parquet(f"{small}/benchmark.parquet").collect()}
    want = plain.contamination(documents, items)
    assert any(hit for _, hit, _ in want.values())
    for doc, (words, hit, met) in want.items():
        row = found[doc]
        assert (row["n_words"], row["n_hit"], row["n_items"], row["contaminated"]) == (words, hit, len(met), hit > 0)
        assert row["items_sha256"] == plain.sha(",".join(sorted(map(str, met))))


def test_repeated_bytes(spark, small, documents):
    found = results(queries.repeated_bytes(spark, small))
    want = plain.cut_repeats(documents, 200)
    assert {d: (r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"]) for d, r in found.items()} == {
        d: (n, gone, spans, plain.sha(kept)) for d, (n, gone, spans, kept) in want.items()}


def test_pieces(spark, small, documents):
    found = results(queries.piece_ids(spark, small))
    model = sentencepiece.SentencePieceProcessor(model_file=queries.piece_model())
    for doc, text in documents.items():
        ids = model.encode(text)
        assert found[doc]["n_tokens"] == len(ids)
        assert found[doc]["ids_sha256"] == plain.sha(",".join(map(str, ids)))
        assert found[doc]["decoded_sha256"] == plain.sha(model.decode(ids))


@pytest.mark.parametrize(("job", "label", "least"), [
    (queries.toxicity_scores, "toxic", 0.9), (queries.quality_scores, "quality", 0.9)])
def test_classifiers_on_labels_they_did_not_see(spark, data_root, job, label, least):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held = job(spark, folder).where("held_out").join(labels, "doc_id")
    right = held.select(F.avg((F.col("predicted") == F.col(label)).cast("double"))).first()[0]
    assert right > least


@pytest.mark.parametrize("job", [
    queries.line_dedup, queries.secret_scan, queries.near_duplicates, queries.benchmark_contamination,
    queries.repeated_bytes, queries.toxicity_scores, queries.quality_scores, queries.piece_ids])
def test_rows_with_nulls_and_repeats_give_a_result_each(spark, odd, job):
    assert job(spark, odd).count() == spark.read.parquet(f"{odd}/documents.parquet").count()
