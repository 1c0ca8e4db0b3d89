"""Prepare a corpus for training a language model, stage by stage.

Each stage reads what the one before it kept, as Parquet, and all but the last
return the columns of the documents table.  A stage takes ``(spark, docs,
tables_dir)``; the folder holds the labels and the benchmark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caudal.llm import toxicity
from caudal.llm.decontamination import find_benchmark
from caudal.llm.line_dedup import drop_repeated_lines
from caudal.llm.near_duplicates import one_of_each_group
from caudal.llm.pieces import encode_documents
from caudal.llm.queries import MAX_DISTANCE, SHINGLE_WORDS, piece_model
from caudal.tables import new_run_dir, read_table


def with_text(rows: DataFrame, text: str) -> DataFrame:
    """The columns of ``row`` with its text replaced and its characters counted again."""
    row = F.col("row").withField("text", F.col(text)).withField("n_chars", F.length(text).cast("long"))
    return rows.select(row.alias("row")).select("row.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity lexicon doesn't reject; all of them where the labels don't give one."""
    model = toxicity.fit(docs, read_table(spark, tables_dir, "labels"), F.lit(True))
    if not model.tells_apart:
        return docs
    return docs.where(toxicity.toxicity_score(spark, F.col("text"), model) < toxicity.REJECT_AT)


def drop_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that an earlier document holds, even where nothing is left."""
    return with_text(drop_repeated_lines(docs), "kept")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return one_of_each_group(docs, SHINGLE_WORDS, MAX_DISTANCE)


def cut_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages that benchmark items contain."""
    found = find_benchmark(docs, read_table(spark, tables_dir, "benchmark"))
    return with_text(found.withColumn("left", F.coalesce("kept", "row.text")), "left")


def encode_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """SentencePiece ids of each document, and the text that they decode to."""
    return encode_documents(docs, piece_model())


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", cut_benchmark),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written to the shared work folder and read again."""
    docs = read_table(spark, tables_dir, "documents")
    folder = new_run_dir(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}_{name}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
