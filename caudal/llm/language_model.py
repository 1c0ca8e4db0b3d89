"""Score texts with a language model that is learned from a corpus.

A text is its words, A-Z in lower case, and one end.  Every bit of it is predicted
from the bytes before it (see :mod:`caudal.llm.spelling`); the text's probability
is the product over its bits.  Beside it stands the plain probability by how
often the corpus has each word.

The vocabulary grows with the corpus, so it is never sent whole to a task.
Texts are read in blocks, and a block gets the entries of its own words by a
join.
"""

from __future__ import annotations

import sys
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caudal.llm.spelling import KINDS, Speller, learn_spelling, portions
from caudal.llm.texts import whole_text
from caudal.tables import new_run_dir

# Ship this module's task functions by value, so executors need no install of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Words after which a block of texts ends, at the next text.
BLOCK_WORDS = 4_000_000
TALLY_SCHEMA = (
    "block long, word binary, place int, count long, doc_id long, learned boolean, n_tokens long, n_bytes long, "
    "words binary, times binary, score double")
SCORE_SCHEMA = (
    "doc_id long, learned boolean, n_tokens long, n_bytes long, n_known long, base_score double, score double")


def words_of(text: str) -> list[bytes]:
    """The words of a text, A-Z in lower case, and an empty one for its end."""
    return [*text.encode().lower().split(), b""]


def spell_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as the strings to learn from."""
    for portion in chain.from_iterable(portions(batch, "text") for batch in batches):
        strings = [b" ".join(words_of(text)) for text in portion["text"].to_pylist()]
        yield pa.RecordBatch.from_arrays([pa.array(strings, pa.binary()), portion["kind"]], ["word", "kind"])


def numbered() -> defaultdict[bytes, int]:
    """Words by their place; a new word takes the next one when it is looked up."""
    places: defaultdict[bytes, int] = defaultdict()
    places.default_factory = places.__len__
    return places


def tally_texts(batches: Iterator[pa.RecordBatch], speller: Speller) -> Iterator[pa.RecordBatch]:
    """A row for each text, with its score and its words by their place in the block, and one for each word of a block."""
    names = [field.split()[0] for field in TALLY_SCHEMA.split(", ")]
    types = {"word": pa.binary(), "words": pa.binary(), "times": pa.binary(), "place": pa.int32(), "learned": pa.bool_(),
             "score": pa.float64()}

    def rows(size: int, **columns) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(columns[n], types.get(n, pa.int64())) if n in columns else pa.nulls(size, types.get(n, pa.int64()))
             for n in names], names)

    def vocabulary() -> Iterator[pa.RecordBatch]:
        words = list(places)
        for begin in range(0, len(words), 50_000):
            part = words[begin:begin + 50_000]
            yield rows(len(part), block=[block] * len(part), word=part, place=range(begin, begin + len(part)),
                       count=learned[begin:begin + len(part)])

    block, held = TaskContext.get().partitionId() << 32, 0
    places = numbered()
    # By place, with room for words to come.
    learned = np.zeros(1024, np.int64)
    for portion in chain.from_iterable(portions(batch, "text") for batch in batches):
        texts, strings = [], []
        for doc_id, text, learn in zip(*[portion[c].to_pylist() for c in ("doc_id", "text", "learn")], strict=True):
            words = words_of(text)
            strings.append(b" ".join(words))
            times = Counter(words)
            ids = np.fromiter(map(places.__getitem__, times), np.int32, len(times))
            often = np.fromiter(times.values(), np.int32, len(times))
            if len(places) > len(learned):
                learned = np.concatenate([learned, np.zeros(len(places), np.int64)])
            if learn:
                learned[ids] += often
            texts.append((doc_id, learn, len(words), len(strings[-1]) + 1, ids.tobytes(), often.tobytes(), block))
            held += len(words)
            if held >= BLOCK_WORDS:
                yield from vocabulary()
                block, held, places, learned = block + 1, 0, numbered(), np.zeros(1024, np.int64)
        if texts:
            columns = ("doc_id", "learned", "n_tokens", "n_bytes", "words", "times", "block")
            yield rows(len(texts), score=speller.log10(strings), **dict(zip(columns, zip(*texts), strict=True)))
    yield from vocabulary()


def add_base_scores(tokens: int, distinct: int, texts: pa.Table, entries: pa.Table) -> pa.Table:
    """A block's texts with their known words and their log10 probability by the counts of single words."""
    counts = entries["count"].to_numpy()[np.argsort(entries["place"].to_numpy())]
    base, known = np.log10((counts + 0.5) / (tokens + 0.5 * (distinct + 1))), counts > 0
    n_known, base_scores = [], []
    for words, times in zip(texts["words"].to_pylist(), texts["times"].to_pylist(), strict=True):
        ids, often = np.frombuffer(words, np.int32), np.frombuffer(times, np.int32)
        n_known.append(int(often @ known[ids]))
        base_scores.append(float(often @ base[ids]))
    kept = texts.select(["doc_id", "learned", "n_tokens", "n_bytes"])
    kept = kept.append_column("n_known", pa.array(n_known, pa.int64()))
    return kept.append_column("base_score", pa.array(base_scores, pa.float64())).append_column("score", texts["score"])


def score_texts(documents: DataFrame, learn: Column, kind: Column) -> tuple[DataFrame, int]:
    """Log10 probability of every text, and the number of words learned from.

    The model learns from rows where ``learn`` holds.  ``kind`` names the kind
    of a text that it learns from (any value, null too); a scored text's own
    kind isn't looked at.  Returns ``doc_id``, ``learned``, ``n_tokens``,
    ``n_bytes`` (words with a blank after each), ``n_known`` (words that the
    corpus has), ``base_score`` (by counts of words alone) and ``score``.

    Null texts count as empty; those consist of their end.  Repeated rows are
    scored each.  Without any text to learn from, all bits are even chances.
    """
    spark = documents.sparkSession
    run = new_run_dir(spark, "language_model")
    chosen = F.pmod(F.xxhash64(kind.cast("string")), F.lit(KINDS)).cast("int")
    rows = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"),
        F.coalesce(learn, F.lit(False)).alias("learn"), chosen.alias("kind"))
    speller = spark.sparkContext.broadcast(learn_spelling(rows.where("learn").select("text", "kind"), spell_out))
    rows.mapInArrow(lambda batches: tally_texts(batches, speller.value), TALLY_SCHEMA).write.parquet(f"{run}/tally")
    words = spark.read.schema(TALLY_SCHEMA).parquet(f"{run}/tally").where("word is not null")
    summed = words.groupBy("word").agg(F.sum("count").alias("count"))
    summed.write.parquet(f"{run}/vocabulary")
    vocabulary = spark.read.schema(summed.schema).parquet(f"{run}/vocabulary")
    totals = vocabulary.agg(F.sum("count").alias("tokens"), F.count_if(F.col("count") > 0).alias("distinct")).first()
    tokens, distinct = totals["tokens"] or 0, totals["distinct"]

    entries = words.select("block", "place", "word").join(vocabulary, "word").drop("word")
    texts = spark.read.schema(TALLY_SCHEMA).parquet(f"{run}/tally").where("word is null").select(
        "block", "doc_id", "learned", "n_tokens", "n_bytes", "words", "times", "score")
    scored = texts.groupBy("block").cogroup(entries.groupBy("block")).applyInArrow(
        lambda one, other: add_base_scores(tokens, distinct, one, other), SCORE_SCHEMA)
    return scored, tokens
