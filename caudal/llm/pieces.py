"""Encode texts into SentencePiece ids and decode them again.

No piece of a typical model crosses from a word into the white-space marker of
the next one, so a text splits into marked words whose segmentations do not
depend on each other.  A task numbers the distinct marked words of some texts,
segments each of them once, and joins the ids back by position.  The table is
local to a group of texts with a bounded size, so no word is shuffled.  A model
with pieces that do cross markers is applied to whole texts instead.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caudal.llm.texts import whole_text

MARKER = "▁"
MARKED_WORD = re.compile(f"{MARKER}*[^{MARKER}]+|{MARKER}+")
# Characters of the texts that share one table of distinct words; a longer text has its own.
GROUP_CHARS = 4_000_000


class WordNumbers(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


class Encoder:
    """A model that segments marked words one by one where its pieces allow it."""

    def __init__(self, model: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = (self.processor.id_to_piece(i) for i in range(self.processor.get_piece_size()))
        marked = self.processor.normalize("a").startswith(MARKER)
        self.splits = marked and not any(MARKER in piece.lstrip(MARKER) for piece in pieces)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the number of ids of each; equal to the library's own encoding."""
        numbers = WordNumbers()
        if self.splits:
            words = [
                np.fromiter(map(numbers.__getitem__, MARKED_WORD.findall(self.processor.normalize(t))), np.int64)
                for t in texts]
            # Encoding puts a marker in front of each word again.
            distinct = self.processor.encode([w[1:] for w in numbers], num_threads=1)
            if MARKER in numbers:  # nothing is left of a lone marker, and an empty text gets none
                distinct[numbers[MARKER]] = [self.processor.piece_to_id(MARKER)]
        else:
            words = [np.array([numbers[t]]) for t in texts]
            distinct = self.processor.encode(list(numbers), num_threads=1)
        sizes = np.fromiter(map(len, distinct), np.int64, len(distinct))
        ids = np.fromiter(chain.from_iterable(distinct), np.int32, int(sizes.sum()))
        begins = np.cumsum(sizes) - sizes
        order = np.concatenate(words) if words else np.zeros(0, np.int64)
        taken = sizes[order]
        places = np.repeat(begins[order] - (np.cumsum(taken) - taken), taken) + np.arange(int(taken.sum()))
        return ids[places], np.array([int(sizes[w].sum()) for w in words], np.int64)


@lru_cache(maxsize=2)
def encoder(model: bytes) -> Encoder:
    """One encoder for each model and Python worker."""
    return Encoder(model)


def groups(texts: pa.Array) -> Iterator[list[str]]:
    """Whole texts, about ``GROUP_CHARS`` characters at a time."""
    held, size = [], 0
    for text in texts:
        text = text.as_py()
        if held and size + len(text) > GROUP_CHARS:
            yield held
            held, size = [], 0
        held.append(text)
        size += len(text)
    if held:
        yield held


def encode_documents(documents: DataFrame, model_path: str) -> DataFrame:
    """``doc_id``, ``ids`` without begin or end, and the ``decoded`` text of every document.

    ``model_path`` is a file on the driver, a few MB at most.  Null and empty
    texts give no ids and an empty text; repeated rows are kept as they are;
    other columns are not read.
    """
    with open(model_path, "rb") as file:
        model = documents.sparkSession.sparkContext.broadcast(file.read())

    @F.arrow_udf("struct<ids:array<int>,decoded:string>")
    def pieces(texts: pa.Array) -> pa.Array:
        own, ids, sizes, decoded = encoder(model.value), [np.zeros(0, np.int32)], [np.zeros(1, np.int64)], []
        for group in groups(texts):
            found, counts = own.encode(group)
            ids.append(found)
            sizes.append(counts)
            decoded += [own.processor.decode(part.tolist()) if len(part) else ""
                        for part in np.split(found, np.cumsum(counts)[:-1])]
        lists = pa.ListArray.from_arrays(
            pa.array(np.cumsum(np.concatenate(sizes)).astype(np.int32)), pa.array(np.concatenate(ids)))
        return pa.StructArray.from_arrays([lists, pa.array(decoded, pa.string())], ["ids", "decoded"])

    return documents.select("doc_id", pieces(whole_text()).alias("pieces")).select("doc_id", "pieces.*")
