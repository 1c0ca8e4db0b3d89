"""Encoding by distinct words equals the library's encoding of whole texts."""

from __future__ import annotations

import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from caudal.llm import pieces
from caudal.llm.queries import piece_model

MODEL = open(piece_model(), "rb").read()
LIBRARY = sentencepiece.SentencePieceProcessor(model_proto=MODEL)
ODD = ["", " ", "  ", "\n", "▁", " ▁ a", "a", " a", "a ", "a  b", "▁▁b", "<s> </s>", "<0x0A>", "é́", "👩‍👩‍👧", "\x00", "x" * 3000,
       " " * 50 + "end"]


def encoded(texts):
    ids, sizes = pieces.encoder(MODEL).encode(texts)
    out, at = [], 0
    for size in sizes:
        out.append(ids[at:at + size].tolist())
        at += size
    return out


def test_odd_texts():
    assert encoded(ODD) == LIBRARY.encode(ODD)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(alphabet=st.one_of(st.sampled_from(" ▁ab\n\t<>é東"), st.characters(codec="utf-8"))), max_size=5))
def test_any_texts(texts):
    assert encoded(texts) == LIBRARY.encode(texts)
