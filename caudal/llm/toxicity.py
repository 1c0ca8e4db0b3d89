"""Score texts for toxicity with a weighted lexicon.

The lexicon is learned from labelled documents: words, and beginnings of words
that inflect, which occur in toxic documents far more often than in clean ones.
Texts are folded first, so that look-alike letters and digits in place of
letters don't hide a term, and one Aho-Corasick pass finds every term.  The
summed weights are normalised by length and calibrated to a probability.
Phrases that start with a term but mark clean documents are exceptions, learned
from the same labels: they cancel the shorter term.
"""

from __future__ import annotations

import re

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caudal.llm.labelled import Calibration, calibrate, labelled_sample

# Labelled documents of each class that a fit reads at most, and terms that a lexicon holds at most.
ROWS_PER_CLASS = 8_000
LEXICON_TERMS = 20_000
STEM_LENGTHS = (4, 5, 6)
REJECT_AT = 0.3

# Characters that stand for a Latin letter: Cyrillic, Greek and full-width look-alikes, digits and signs.
# I, l and 1 are told apart by nobody, so they fold to one letter.
LOOK_ALIKES = {
    "a": "аα@4", "b": "ЬвβВ8", "c": "сϲ", "e": "еε3€", "h": "һнН", "i": "іιlӏ1!|", "j": "ј", "k": "кκ", "m": "мМ",
    "n": "пη", "o": "оοσ0", "p": "рρ", "s": "ѕ5$", "t": "тτ7", "u": "υ", "v": "ν", "w": "ѡω", "x": "хχ", "y": "уγ",
}
FOLDED = str.maketrans(
    {sign: letter for letter, signs in LOOK_ALIKES.items() for sign in signs}
    | {chr(0xFF41 + i): "i" if i == 11 else chr(0x61 + i) for i in range(26)})
# A sign counts as a letter only beside one: "tr@sh", but not "stop!".
LONE_SIGNS = re.compile(r"[@!|$€]+(?!\w)|(?<!\w)[!|€]+")
GAPS = re.compile(r"[\W_]+")


def fold(text: str) -> str:
    """Lower-case words with look-alikes replaced, each between single spaces."""
    return f" {GAPS.sub(' ', LONE_SIGNS.sub(' ', text.lower()).translate(FOLDED)).strip()} "


def terms_of(folded: str) -> set[str]:
    """Distinct lexicon candidates of a folded text: `` word `` and `` stem``."""
    words = set(folded.split())
    return {f" {w} " for w in words if len(w) > 2} | {f" {w[:n]}" for w in words for n in STEM_LENGTHS if len(w) > n}


def phrases_of(folded: str, terms: set[str]) -> set[str]:
    """Distinct pairs of words, `` word next ``, whose first word is a term or starts with one."""
    words = folded.split()
    return {f" {one} {two} " for one, two in zip(words, words[1:], strict=False)
            if f" {one} " in terms or any(f" {one[:n]}" in terms for n in STEM_LENGTHS)}


class ToxicityModel:
    """Weighted terms, exceptions (weight 0) and the calibration of their sum."""

    def __init__(self, weights: dict[str, float], calibration: Calibration):
        self.weights, self.calibration = weights, calibration
        self.automaton = None

    @property
    def tells_apart(self) -> bool:
        """Whether terms raise the score; otherwise it says nothing about a single text."""
        return bool(self.weights) and self.calibration.slopes[0] > 0

    def __getstate__(self) -> dict:
        return self.__dict__ | {"automaton": None}

    def raw(self, text: str) -> float:
        """Weights of the longest terms at each place, for the length of the text."""
        if not self.weights:
            return 0.0
        if self.automaton is None:
            self.automaton = ahocorasick.Automaton()
            for term, weight in self.weights.items():
                self.automaton.add_word(term, (len(term), weight))
            self.automaton.make_automaton()
        folded = fold(text)
        # Ends come in ascending order, so a longer term replaces the shorter ones at its start.
        longest = {end - length: weight for end, (length, weight) in self.automaton.iter(folded)}
        return sum(longest.values()) / np.log2(8 + folded.count(" "))


def evidence(share: float) -> Column:
    """Log-likelihood ratio of the counts ``toxic`` of ``all`` against the share of toxic texts."""
    rate = F.col("toxic") / F.col("all")
    toxic = F.when(rate > 0, rate * F.log(rate / share)).otherwise(0.0)
    clean = F.when(rate < 1, (1 - rate) * F.log((1 - rate) / (1 - share))).otherwise(0.0)
    return F.col("all") * (toxic + clean)


def learn_exceptions(sample: DataFrame, terms: set[str], share: float) -> list[str]:
    """Phrases that start with a lexicon term and occur in clean texts more often than chance explains."""

    @F.arrow_udf("array<string>")
    def phrases(texts: pa.Array) -> pa.Array:
        return pa.array((list(phrases_of(fold(t.as_py()), terms)) for t in texts), pa.list_(pa.string()))

    counted = (
        sample.select(F.explode(phrases("text")).alias("phrase"), "label")
        .groupBy("phrase").agg(F.sum("label").alias("toxic"), F.count("*").alias("all")).where("all > 2").persist())
    bar = float(np.log(max(2, counted.count())) + 1)
    chosen = (
        counted.where((F.col("toxic") < share * F.col("all")) & (evidence(share) > bar))
        .orderBy(F.desc("all"), "phrase").limit(LEXICON_TERMS))
    found = [row["phrase"] for row in chosen.collect()]
    counted.unpersist()
    return found


def learn_terms(sample: DataFrame) -> dict[str, float]:
    """Terms with their weights from labelled texts, and their exceptions with weight 0.

    A term enters when chance would hardly give one such term among all that
    were counted: its log-likelihood ratio exceeds the log of their number.
    """

    @F.arrow_udf("array<string>")
    def terms(texts: pa.Array) -> pa.Array:
        return pa.array((list(terms_of(fold(t.as_py()))) for t in texts), pa.list_(pa.string()))

    sizes = {row["label"]: row["count"] for row in sample.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return {}
    share = sizes[1] / (sizes[0] + sizes[1])
    counted = (
        sample.select(F.explode(terms("text")).alias("term"), "label")
        .groupBy("term").agg(F.sum("label").alias("toxic"), F.count("*").alias("all"))
        .where("all > 2").persist())
    bar = float(np.log(max(2, counted.count())) + 1)
    rate = F.col("toxic") / F.col("all")
    chosen = (
        counted.where((rate > share) & (evidence(share) > bar))
        .select("term", F.log((F.col("toxic") + 0.5) / sizes[1] * sizes[0] / (F.col("all") - F.col("toxic") + 0.5))
                .alias("weight"))
        .orderBy(F.desc("weight"), "term").limit(LEXICON_TERMS))
    weights = {row["term"]: row["weight"] for row in chosen.collect()}
    stems = [term for term in weights if not term.endswith(" ")]
    if stems:
        stem = F.explode(F.array(*[F.substring("term", 1, n + 1) for n in STEM_LENGTHS]))
        found = sample.sparkSession.createDataFrame([(s,) for s in stems], "stem string")
        harmless = (
            counted.where((F.col("term").endswith(" ")) & (rate < share)).withColumn("stem", stem)
            .join(F.broadcast(found), "stem").groupBy("term").agg(F.max("all").alias("all"))
            .orderBy(F.desc("all"), "term").limit(LEXICON_TERMS))
        weights |= {row["term"]: 0.0 for row in harmless.collect()}
    counted.unpersist()
    if weights:
        marks = {term for term, weight in weights.items() if weight > 0}
        weights |= dict.fromkeys(learn_exceptions(sample, marks, share), 0.0)
    return weights


def fit(
    documents: DataFrame, labels: DataFrame, usable: Column, rows_per_class: int = ROWS_PER_CLASS,
    exceptions: tuple[str, ...] = (),
) -> ToxicityModel:
    """Learn from labelled documents where ``usable`` holds (1 toxic, 0 clean).

    ``exceptions`` are harmless phrases to add to those that the labels give.

    Three quarters of the sample give the lexicon and the rest, unseen by it,
    calibrates the score; where the rest lacks a class, the whole sample does.
    Without labels of both classes every text gets the share of toxic ones (one
    half without any).
    """
    sample, sizes = labelled_sample(documents, labels, "toxic", usable, rows_per_class)
    unseen = F.pmod(F.xxhash64("text"), F.lit(4)) == 0
    sample = sample.checkpoint()
    weights = learn_terms(sample.where(~unseen))
    weights |= {fold(phrase): 0.0 for phrase in exceptions} if weights else {}
    model = ToxicityModel(weights, Calibration([1.0], 0.0))
    raw = raw_score(sample.sparkSession, F.col("text"), model).alias("raw")
    rows = sample.where(unseen).select(raw, "label").toPandas()
    if weights and rows["label"].nunique() < 2:
        rows = sample.select(raw, "label").toPandas()
    model.calibration = calibrate(rows[["raw"]].to_numpy(), rows["label"].to_numpy(), sizes)
    return model


def raw_score(spark: SparkSession, text: Column, model: ToxicityModel) -> Column:
    """Normalised weight of the lexicon terms in a text column."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def raw(texts: pa.Array) -> pa.Array:
        return pa.array([shared.value.raw(t.as_py()) for t in texts], pa.float64())

    return raw(text)


def toxicity_score(spark: SparkSession, text: Column, model: ToxicityModel) -> Column:
    """0 to 1 for each text, higher for toxic ones; null and empty texts count as texts without any term."""
    z = model.calibration.slopes[0] * raw_score(spark, F.coalesce(text, F.lit("")), model) + model.calibration.offset
    return 1 / (1 + F.exp(-z))
