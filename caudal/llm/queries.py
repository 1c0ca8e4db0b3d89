"""Corpus jobs over a folder of Parquet tables.

Each function takes ``(spark, tables_dir)``, applies one operator to a whole
table and returns a row for each document, with digests in place of texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caudal.llm import compression_quality, toxicity
from caudal.llm.chat_format import format_conversations, learned_text, parse
from caudal.llm.decontamination import find_benchmark
from caudal.llm.fingerprints import likeness, near_counts, simhash
from caudal.llm.labelled import held_out
from caudal.llm.language_model import score_texts
from caudal.llm.line_dedup import drop_repeated_lines
from caudal.llm.manifest import build_manifest, fold, record_digest, siblings_digest
from caudal.llm.near_duplicates import near_duplicate_groups
from caudal.llm.pieces import encode_documents
from caudal.llm.repeated_bytes import remove_repeats
from caudal.llm.secret_scan import KINDS, scan_documents
from caudal.llm.texts import hex_digest
from caudal.tables import read_table

# Words in a shingle, and bits by which linked fingerprints may differ.
SHINGLE_WORDS, MAX_DISTANCE = 3, 2
TOXIC_FOLDS, TOXIC_HELD_OUT = 4, 2
QUALITY_FOLDS, QUALITY_HELD_OUT = 5, 0
MODEL_FOLDS, MODEL_HELD_OUT = 5, 1
POSITIVE_AT = 0.3
PIECE_MODEL = "piece_bpe_32k.model"


def hex_code(code: Column) -> Column:
    """A 64-bit fingerprint as 16 lower-case hex digits."""
    return F.lpad(F.lower(F.hex(code)), 16, "0")


def piece_model() -> str:
    """Path of the SentencePiece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)


def line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that stay when each line is kept in its first document only."""
    kept = drop_repeated_lines(read_table(spark, tables_dir, "documents"))
    return kept.select(
        "row.doc_id", F.col("n_lines").cast("long"), F.col("n_dropped").cast("long"),
        hex_digest(F.col("kept")).alias("kept_sha256"))


def secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in each document: counts by pattern and the place of every span."""
    found = scan_documents(read_table(spark, tables_dir, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    def listed(secrets: Column) -> Column:
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("secrets", lambda s: s["kind"] != KINDS[-1])
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        hex_digest(listed(base)).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of each document."""
    groups = near_duplicate_groups(read_table(spark, tables_dir, "documents"), SHINGLE_WORDS, MAX_DISTANCE)
    return groups.select("doc_id", hex_code(F.col("code")).alias("fingerprint"), "component_id")


def compare_fingerprints(edited: DataFrame) -> DataFrame:
    """Fingerprints of texts and of edited versions, and how alike they and the next texts' are.

    ``edited`` has ``doc_id``, ``next_id``, ``text`` and ``edited``.  For ids
    divisible by 100, ``n_near`` counts the documents, itself included, within
    a few bits.
    """
    versions = edited.select(
        "doc_id", "next_id", F.length("text").cast("long").alias("n_chars"),
        hex_digest(F.col("edited")).alias("edited_sha256"),
        F.explode(F.array(
            F.struct(F.lit(False).alias("changed"), F.col("text").alias("body")),
            F.struct(F.lit(True).alias("changed"), F.col("edited").alias("body")))).alias("version"),
    ).select("doc_id", "next_id", "n_chars", "edited_sha256", "version.*")
    keys = ["doc_id", "next_id", "n_chars", "edited_sha256"]
    coded = simhash(versions, [*keys, "changed"], "body")
    pairs = coded.groupBy(*keys).agg(
        F.max(F.when(~F.col("changed"), F.col("fingerprint"))).alias("fingerprint"),
        F.max(F.when(F.col("changed"), F.col("fingerprint"))).alias("edited_fingerprint")).checkpoint()
    following = pairs.groupBy(F.col("doc_id").alias("next_id")).agg(F.min("fingerprint").alias("next_fingerprint"))
    asked = pairs.where(F.col("doc_id") % 100 == 0)
    near = near_counts(asked, pairs)
    near = asked.select(F.col("doc_id").alias("asked_id"), "fingerprint").join(near, "fingerprint").groupBy(
        "asked_id").agg(F.max("n_near").alias("n_near"))
    return (
        pairs.join(following, "next_id", "left").join(near, F.col("doc_id") == F.col("asked_id"), "left")
        .select(
            "doc_id", "n_chars", "edited_sha256", hex_code(F.col("fingerprint")).alias("fingerprint"),
            hex_code(F.col("edited_fingerprint")).alias("edited_fingerprint"),
            likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
            likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"), "n_near"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document inside passages of benchmark items, and the items."""
    found = find_benchmark(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    hit = F.aggregate("runs", F.lit(0).cast("long"), lambda n, run: n + run["last"] - run["first"])
    items = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return found.select(
        "row.doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        hex_digest(items).alias("items_sha256"), (hit > 0).alias("contaminated"))


def repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without byte strings that occur elsewhere too."""
    return remove_repeats(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each document is toxic, learned from three of four folds of the labels."""
    documents = read_table(spark, tables_dir, "documents")
    unseen = held_out(TOXIC_FOLDS, TOXIC_HELD_OUT)
    model = toxicity.fit(documents, read_table(spark, tables_dir, "labels"), ~unseen)
    scored = documents.select(
        "doc_id", unseen.alias("held_out"), toxicity.toxicity_score(spark, F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= POSITIVE_AT).cast("int"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each document is of good quality, learned from four of five folds of the labels."""
    documents = read_table(spark, tables_dir, "documents")
    unseen = held_out(QUALITY_FOLDS, QUALITY_HELD_OUT)
    model = compression_quality.fit(documents, read_table(spark, tables_dir, "labels"), ~unseen)
    scored = documents.select(
        "doc_id", unseen.alias("held_out"),
        compression_quality.quality_score(spark, F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= POSITIVE_AT).cast("int"))


def read_back_conversations(conversations: DataFrame) -> DataFrame:
    """Format conversations and report what the formatted texts say when they are read again."""
    written = format_conversations(conversations).withColumns({
        "turns": parse(F.col("formatted")), "loss": learned_text(F.col("formatted"), F.col("learned"))})
    lines = F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")))
    return written.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        hex_digest(F.array_join(lines, "")).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), hex_digest(F.col("loss")).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def piece_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SentencePiece ids of each document and the text that they decode to."""
    encoded = encode_documents(read_table(spark, tables_dir, "documents"), piece_model())
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        hex_digest(F.array_join(F.col("ids").cast("array<string>"), ",")).alias("ids_sha256"),
        hex_digest(F.col("decoded")).alias("decoded_sha256"))


def audit_documents(documents: DataFrame) -> DataFrame:
    """Manifest entry of each document, and the root that its record leads to with ``found_n_chars`` for ``n_chars``."""
    def digest(n_chars: str) -> Column:
        return record_digest([F.col(c) for c in ("doc_id", "source", "lang", n_chars, "text")])

    records = documents.select("doc_id", "lang", digest("n_chars").alias("leaf"), digest("found_n_chars").alias("found"))
    entries = build_manifest(records, F.col("leaf"), "lang", "doc_id")
    folded = fold(F.col("record.found"), F.col("path"))
    return entries.select(
        "record.doc_id", "leaf", "subroot", "root", siblings_digest(F.col("path")).alias("proof_sha256"),
        folded.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of each document, by a model learned from four of five folds and by counts of words."""
    learn = ~held_out(MODEL_FOLDS, MODEL_HELD_OUT)
    scored, train_tokens = score_texts(read_table(spark, tables_dir, "documents"), learn, F.col("lang"))
    bits = -F.col("score") / F.log10(F.lit(2.0))
    return scored.select(
        "doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known",
        F.lit(train_tokens).cast("long").alias("train_tokens"), "base_score", "score",
        (bits / F.col("n_bytes")).alias("bits_per_byte"))
