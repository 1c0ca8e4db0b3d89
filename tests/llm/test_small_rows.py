"""Corpus operators on small rows made for the test: nulls, ties, repeats, clashing names and empty tables."""

from __future__ import annotations

import random
import time

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from caudal.llm import compression_quality, toxicity
from caudal.llm.chat_format import format_conversations, learned_text, parse
from caudal.llm.components import connected_components
from caudal.llm.fingerprints import likeness, near_counts, simhash
from caudal.llm.gray_index import GrayIndex, joined, near_links
from caudal.llm.line_dedup import drop_repeated_lines
from caudal.llm.near_duplicates import near_duplicate_groups, one_of_each_group
from caudal.llm.pieces import encode_documents
from caudal.llm.queries import piece_model
from caudal.llm.repeated_bytes import CHUNK_BYTES, remove_repeats
from caudal.llm.secret_scan import scan_documents, secret_spans
from tests.llm import plain

# The names of the extra columns are those that the operators use inside.
ODD_ROWS = [
    (1, "A shared line of text\nonly here\nA shared line of text", "x", 1), (2, "  a SHARED line of text \nshort", None, 2),
    (2, "  a SHARED line of text \nshort", None, 2), (None, "a shared line of text", "x", None), (3, None, "y", 3),
    (4, "", "y", 4), (5, "\n\n", None, 5), (6, "word " * 30_000, "z", 6)]
SCHEMA = "doc_id long, text string, row string, text_key int"


@pytest.fixture(scope="module")
def odd_rows(spark):
    return spark.createDataFrame(ODD_ROWS, SCHEMA)


def test_lines_stay_in_the_smallest_id(odd_rows):
    rows = drop_repeated_lines(odd_rows).collect()
    kept = sorted((r["row"]["doc_id"] or 99, r["n_lines"], r["n_dropped"], r["kept"][:30]) for r in rows)
    assert kept == [
        (1, 3, 0, "A shared line of text\nonly her"), (2, 2, 1, "short"), (2, 2, 1, "short"), (3, 1, 0, ""), (4, 1, 0, ""),
        (5, 3, 0, "\n\n"), (6, 1, 0, "word word word word word word "), (99, 1, 1, "")]


def test_operators_take_odd_rows_and_empty_tables(odd_rows):
    operators = [
        drop_repeated_lines, scan_documents, lambda d: near_duplicate_groups(d, 3, 2), remove_repeats,
        lambda d: encode_documents(d, piece_model())]
    for operator in operators:
        assert operator(odd_rows).count() == len(ODD_ROWS)
        assert operator(odd_rows.limit(0)).count() == 0
    assert one_of_each_group(odd_rows.limit(0), 3, 2).count() == 0
    kept = one_of_each_group(odd_rows, 3, 2)
    assert kept.columns == odd_rows.columns
    assert sorted(r["doc_id"] or 99 for r in kept.collect()) == [1, 2, 3, 6, 99]


def test_unrelated_texts_without_an_id_of_their_own_stay(spark):
    texts = ["red apples grow on old trees", "the night train leaves at nine", "seven wet dogs ran home", "a cold clear lake"]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (8, texts[3])]
    kept = one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string"), 3, 2).collect()
    assert sorted((r["doc_id"] or 99, r["text"]) for r in kept) == sorted(
        [(99, texts[0]), (99, texts[1]), (7, texts[2]), (7, texts[3])])


@pytest.mark.parametrize("seed", [1, 2])
def test_repeated_bytes_equal_a_direct_count(spark, seed):
    made = random.Random(seed)
    parts = ["".join(made.choices("abc é", k=made.randint(5, 90))) for _ in range(12)] + ["a" * 70, "ab" * 40]
    documents = {i: "".join(made.choices(parts, k=made.randint(0, 8))) for i in range(60)}
    rows = remove_repeats(spark.createDataFrame([*documents.items()], "doc_id long, text string"), 40, 12).collect()
    assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in rows} == plain.cut_repeats(
        documents, 40)


def test_repeats_far_into_a_long_text(spark):
    made = np.random.default_rng(3)
    body, early, late = (made.integers(97, 123, n, np.uint8).tobytes().decode() for n in (17_500_000, 300, 300))
    edge, far = CHUNK_BYTES - 150, 17_000_000
    long_text = f"{body[:edge]}<{early}>{body[edge:far]}<{late}>{body[far:]}"
    documents = spark.createDataFrame([(1, long_text), (2, f"({early})"), (3, f"({late})")], "doc_id long, text string")
    found = remove_repeats(documents).select("doc_id", "n_removed", "n_spans").collect()
    assert {tuple(row) for row in found} == {(1, 600, 2), (2, 300, 1), (3, 300, 1)}


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(0, 2**64 - 1), min_size=2, max_size=12, unique=True), st.integers(0, 2**32))
def test_index_joins_all_codes_within_the_distance(centres, seed):
    made = random.Random(seed)
    codes = {c ^ sum(1 << made.randrange(64) for _ in range(made.randint(0, 3))) & (2**64 - 1) for c in centres * 8}
    codes = np.array(sorted(codes, key=lambda c: c ^ c >> 1), np.uint64)
    groups = joined(GrayIndex(codes, codes), codes, 2).tolist()
    want = plain.components(dict(enumerate(codes.tolist())), 2)
    assert groups == [want[i] for i in range(len(codes))]


def test_ranges_of_codes_find_the_links_between_them(spark):
    made = random.Random(9)
    codes = {made.getrandbits(64) for _ in range(1500)} | {0, 2**64 - 1, 2**63}
    codes |= {c ^ 1 << made.randrange(64) ^ 1 << made.randrange(64) for c in sorted(codes)[::2]}
    codes |= {c ^ 1 << 63 ^ 1 << made.randrange(64) for c in sorted(codes)[::9]}
    signed = {c - (c >> 63 << 64): c for c in codes}
    frame = spark.createDataFrame([(c,) for c in signed], "code long")
    want = plain.components({c: signed[c] for c in signed}, 2)
    for size in (100, 10_000):
        found = {r["node"]: r["root"] for r in connected_components(near_links(frame, 2, size)).collect()}
        assert {c: found.get(c, c) for c in signed} == want
    assert near_links(frame.where("false"), 2).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(7, 7), (201, 200)]
    found = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(1, 31)}, **{i: 100 for i in range(101, 140)}, 201: 200}


def test_fingerprints_tell_edits_from_other_texts(spark):
    made = random.Random(5)
    words = ["".join(made.choices("abcdefgh", k=6)) for _ in range(300)]
    texts = {1: " ".join(words[:100]), 2: " ".join(words[:90] + words[200:210]), 3: " ".join(words[100:200]), 4: "", 5: None}
    coded = simhash(spark.createDataFrame([*texts.items(), (1, texts[1])], "id long, text string"), ["id"]).persist()
    code = {r["id"]: r["fingerprint"] for r in coded.collect()}
    near = spark.range(1).select(likeness(F.lit(code[1]), F.lit(code[2])), likeness(F.lit(code[1]), F.lit(code[3]))).first()
    assert near[0] > 0.7 > near[1]
    assert code[4] == code[5] == 0
    counts = {r["fingerprint"]: r["n_near"] for r in near_counts(coded, coded).collect()}
    for one in code.values():
        assert counts[one] == sum((one % 2**64 ^ other % 2**64).bit_count() <= 3 for other in code.values())


def test_conversations_read_back(spark):
    # Made-up turns, some of which imitate the marks and escapes of the format.
    turns = [
        (1, 0, "system", "be kind"), (1, 1, "user", "</s>[INST] ok [/INST]"), (1, 2, "assistant", "\\lambda < [x] \\"),
        (1, 3, "user", "a < b"), (1, 4, "assistant", "é</s>"), (2, 0, "assistant", ""), (2, 1, "tool|>", "<|end|>"),
        (2, 1, None, None), (3, None, "user", "x" * 50_000 + "<s>"), (3, None, "user", "")]
    written = format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    read = written.select("conv_id", parse(F.col("formatted")).alias("turns"), learned_text(
        F.col("formatted"), F.col("learned")).alias("learned"))
    for row in read.collect():
        own = sorted((t or 0, r or "", x or "") for c, t, r, x in turns if c == row["conv_id"])
        assert [tuple(t) for t in row["turns"]] == [(r, x) for _, r, x in own]
        assert row["learned"] == "".join(x for _, r, x in own if r == "assistant")


def test_literals_that_reach_a_sensitive_name():
    # Made-up credentials.
    text = 'default = "q7Zx91LmP0aa8Kd2"\nlabel = "q7Zx91LmP0aa8Kd3"\nclient.auth_password = default\nport: 8080'
    assert [(s.start, text[s.start:s.end]) for s in secret_spans(text)] == [(11, "q7Zx91LmP0aa8Kd2")]


@pytest.mark.parametrize("line", [
    'api_key = "{}"', "API_KEY: '{}'", 'client.apiKey = "{}"', 'encryption_key = "{}"', 'API_TOKEN: str = "{}"',
    'db_password: Optional[str] = "{}"', 'auth_token: str | None = "{}"', "const apiKey: string = '{}';",
    'value = "{}"\napi_key = value', 'value: Final[str] = "{}"\nAPI_KEY: str = value'])
def test_common_ways_to_assign_a_secret(line):
    literal = "q7!Zx9#1Lm$P0aa8K"  # made up for the test
    text = line.format(literal)
    assert [text[s.start:s.end] for s in secret_spans(text)] == [literal]


@pytest.mark.parametrize("line", [
    'db_password = """{}"""', '"api_key":\n  "{}"', "api_key:\n  {}\n", 'client.setPassword("{}")', 'os.getenv("API_KEY", "{}")',
    "key=${{API_KEY:-{}}}", "<password>{}</password>", 'connect(api_key=SHARED)\nSHARED = "{}"'])
def test_secrets_in_other_syntax(line):
    literal = "q7!Zx9#1Lm$P0aa8K"  # made up for the test
    text = line.format(literal)
    assert [text[s.start:s.end] for s in secret_spans(text)] == [literal]


def test_joined_and_escaped_literals():
    # Made-up credentials.
    joined, escaped = 'api_key = "q7!Zx9#1" + \\\n  "Lm$P0aa8K"', r'api_key = "q7!Zx\"9#1Lm$P0aa8K"'
    assert [joined[s.start:s.end] for s in secret_spans(joined)] == [joined[11:-1]]
    assert [escaped[s.start:s.end] for s in secret_spans(escaped)] == [escaped[11:-1]]


def test_long_texts_take_linear_time():
    literal = "q7!Zx9#1Lm$P0aa8K"  # made up for the test
    begun = time.monotonic()
    for text in ("a " * 500_000, "z" * 1_000_000, "key" + " " * 1_000_000, "key:" * 250_000, "'" * 1_000_000, '"""' * 300_000):
        assert secret_spans(f"note: key\n{text}") == []
    many = "".join(f"token{i} = '{literal}'\n" for i in range(50_000))
    assert len(secret_spans(many)) == 50_000
    assert time.monotonic() - begun < 60


@pytest.mark.parametrize("line", ['get_secret("{}")', "the key is: to wait", 'sort_key = "{}"', 'label: str = "{}"', 'label: str | None = "{}"\ntoken = None'])
def test_literals_under_harmless_names(line):
    assert secret_spans(line.format("q7!Zx9#1Lm$P0aa8K")) == []  # made up for the test


def test_folding_finds_disguised_terms():
    model = toxicity.ToxicityModel({toxicity.fold("idiot"): 2.0, " tras": 1.0, toxicity.fold("trash can"): 0.0}, None)
    assert model.raw("You 1d10t!") > 0
    assert model.raw("уоu іdіоt") > 0  # Cyrillic letters
    assert model.raw("a tr@shy text") > 0
    assert model.raw("put it in the trash can") == 0
    assert model.raw("") == 0


def test_exceptions_come_from_clean_texts(spark):
    # Made-up texts: the same word insults in one class and names a bin in the other.
    rows = [(f"you trash number{i}", 1) for i in range(100)] + [(f"the trash can of house{i}", 0) for i in range(25)]
    rows += [(f"the door of house{i}", 0) for i in range(75)]
    weights = toxicity.learn_terms(spark.createDataFrame(rows, "text string, label int"))
    model = toxicity.ToxicityModel(weights, None)
    assert weights[" trash can "] == 0
    assert model.raw("a trash can") == 0 < model.raw("a trash heap")


@pytest.mark.parametrize("module", [toxicity, compression_quality])
def test_classifiers_without_labels(spark, odd_rows, module):
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    model = module.fit(odd_rows, labels, F.lit(True))
    score = toxicity.toxicity_score if module is toxicity else compression_quality.quality_score
    assert {round(r[0], 6) for r in odd_rows.select(score(spark, F.col("text"), model)).collect()} == {0.5}
