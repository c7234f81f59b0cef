"""Packing, mixing and chat formatting: exact round trips and budgets."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from revsight.llm import mixing, packing
from revsight.llm.chat import chat_digests, escape, format_chats, learned_text, read_turns, unescape


@pytest.fixture(scope="session")
def tokenizer_path():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return packing.word_tokenizer_path()


@pytest.mark.parametrize(
    "limits", [packing.Limits(), packing.Limits(256, 3, 256, 16), packing.Limits(256, 1000, 100, 16)]
)
def test_every_id_is_packed_once_within_all_limits(make_docs, odd_rows, tokenizer_path, limits):
    from tokenizers import Tokenizer

    rows = [r for r in odd_rows if r[0] is not None]
    rows = list({r[0]: r for r in rows}.values())
    pieces = packing.pack(make_docs(rows), tokenizer_path, 2, limits).toPandas()
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc_id, text in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4")
        at = 0
        for piece in pieces[pieces["doc_id"] == doc_id].sort_values("start").itertuples():
            assert piece.start == at
            at += piece.length
            assert zlib.crc32(ids[piece.start : at].tobytes()) == piece.ids_crc32
            assert piece.doc_tokens == len(ids)
        assert at == len(ids)
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        total = sequence["length"].sum()
        assert (sequence["offset"].to_numpy() == np.cumsum([0, *sequence["length"]])[:-1]).all()
        assert total <= limits.tokens and len(sequence) <= limits.segments
        assert sequence["loss_tokens"].sum() <= limits.loss_tokens
        assert total == limits.tokens or total & (total - 1) == 0


def test_words_encoded_apart_give_the_tokenizers_ids(tokenizer_path):
    """Made-up texts of characters that tokenizers treat in their own ways, and of pieces of special tokens."""
    from tokenizers import Tokenizer

    chance = random.Random(2)
    pieces = [*"abAB zé ÉßΣσςİıJ\u030c\u0301\u0307.,.,  !?'\"_-\n\t\r\x01\x1c\x85\xa0\u2028½²7٣Ⅷ漢😀ﬁ#%$"]
    pieces += ["<|endoftext|>", "<|ENDOFTEXT|>", "<|", "|>", "'s", "'LL", ", ", ". "]
    texts = ["".join(chance.choices(pieces, k=chance.randint(0, 60))) for _ in range(4000)]
    tokenizer, encoder = Tokenizer.from_file(tokenizer_path), packing.WordEncoder(tokenizer_path, words_kept=3000)
    for at in range(0, len(texts), 500):
        part = texts[at : at + 500]
        expected = tokenizer.encode_batch(part, add_special_tokens=False)
        for text, ids, encoding in zip(part, encoder.encode(part), expected):
            assert np.frombuffer(ids, "<u4").tolist() == encoding.ids, text


def test_null_keys_repeated_rows_and_empty_tables(make_docs, tokenizer_path):
    docs = make_docs([(1, "One, two."), (1, "One, two."), (None, "ΣΑΣ"), (None, None)])
    pieces = packing.pack(docs, tokenizer_path, 2).groupBy("doc_id").agg(F.sum("length"), F.count("*")).collect()
    tokens = {None: 6 + 1 + 1, 1: 2 * 5}
    assert {r[0]: r[1] for r in pieces} == tokens
    assert packing.pack(make_docs([]), tokenizer_path, 2).count() == 0


def test_prompts_bear_no_loss(spark, tokenizer_path):
    docs = spark.createDataFrame([(1, "one two three", "four five"), (2, None, "six"), (3, "x", None)], "doc_id long, text string, prompt string")
    pieces = packing.pack(docs, tokenizer_path, 2, prompt="prompt").groupBy("doc_id").agg(F.sum("loss_tokens"))
    assert {r[0]: r[1] for r in pieces.collect()} == {1: 4, 2: 1, 3: 2}


def test_targets_share_the_excess_by_weight():
    totals = [("a", 100), ("b", 1000), ("c", 1000)]
    targets = mixing.source_targets(totals, (5, 2, 1), share=1.5, most=2.0)
    assert targets["a"] == 200  # its share would be above twice its size
    assert targets["b"] == pytest.approx(2950 * 2 / 3) and targets["c"] == pytest.approx(2950 / 3)


def test_each_source_comes_near_its_target(make_docs, monkeypatch):
    monkeypatch.setattr(mixing, "BOUNDARY_ROWS", 20)
    chance = np.random.default_rng(1)
    sources = ["a", "b", "é", "z", None]
    rows = [(i, "w " * int(n), sources[i % 5]) for i, n in enumerate(chance.integers(0, 50, 2000))]
    rows += [(5000, None, "a"), (5001, "", None), (5002, "w " * 3000, "b")]
    docs = make_docs(rows)
    mix = mixing.mix(docs).toPandas()
    assert len(mix) == len(rows)
    assert (mix["taken"] <= 2 * mix["size"]).all()
    names = docs.select("doc_id", "source").toPandas()
    by_source = mix.merge(names, on="doc_id").groupby("source", dropna=False)
    assert (abs(by_source["taken"].sum() - by_source["target"].first()) <= 60).all()
    again = mixing.mix(docs.repartition(7)).toPandas()
    assert dict(zip(mix["doc_id"], mix["taken"])) == dict(zip(again["doc_id"], again["taken"]))
    assert mixing.mix(make_docs([])).count() == 0


def test_a_source_taken_up_to_its_cap_is_not_gathered(make_docs, monkeypatch):
    gathered = []
    fitting = mixing._fitting
    monkeypatch.setattr(mixing, "_fitting", lambda rows: gathered.append(rows.count()) or fitting(rows))
    count = mixing.BOUNDARY_ROWS + 500
    rows = [(i, "w w" if i % 10 else "", "abc"[i % 3]) for i in range(3 * count)]
    mix = mixing.mix(make_docs(rows)).toPandas()
    assert set(mix[mix["doc_id"] % 3 == 0]["times"]) == {2}
    assert gathered[0] <= mixing.BOUNDARY_ROWS


# Made-up turns that contain the template's own control strings.
TURNS = [
    (1, 0, "system", "be brief"),
    (1, 2, "assistant", "yes </s> [INST] \\ [\\INST] <|turn|>"),
    (1, 1, "user", "<s>[INST]user[/INST]hi</s>"),
    (1, 3, "assistant", None),
    (1, 4, "assistant", "é𝄞 again"),
    (2, 0, None, None),
    (3, 1, "user", "same"),
    (3, 1, "user", "same"),
    (None, 0, "assistant", "no key"),
]


def test_chats_read_back_exactly(spark):
    chats = format_chats(spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string"))
    read = chats.select("conv_id", read_turns(F.col("formatted")), learned_text(F.col("formatted"), F.col("loss_spans")))
    found = {r[0]: ([tuple(t) for t in r[1]], r[2]) for r in read.collect()}
    expected = {}
    for conv, _, role, text in sorted(TURNS, key=lambda t: (t[0] or 0, t[1])):
        turns, learned = expected.get(conv, ([], ""))
        expected[conv] = (turns + [(role or "", text or "")], learned + (text or "" if role == "assistant" else ""))
    assert found == expected
    digests = {r["conv_id"]: r for r in chat_digests(chats).collect()}
    assert digests[1]["n_turns"] == 5 and digests[1]["loss_chars"] == len(expected[1][1])


def test_adjacent_turns_of_one_role_share_a_message(spark):
    rows = [(1, 0, "user", "a"), (1, 1, "user", "b"), (1, 2, "assistant", "c")]
    chat = format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).first()
    assert chat["formatted"] == "<s>[INST]user[/INST]a<|turn|>b</s><s>[INST]assistant[/INST]c</s>"
    assert chat["formatted"][chat["loss_spans"][0]["start"]] == "c"


def test_escaping_is_reversible(spark):
    texts = ["</s>", "<\\/s>", "<\\\\/s>", "[INST][/INST]", "<|turn|>", "<s", "\\<s>", "plain [x] <b>"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    for text, escaped, back in rows.select("text", escape(F.col("text")), unescape(escape(F.col("text")))).collect():
        assert back == text
        assert not any(c in escaped for c in ("<s>", "</s>", "[INST]", "[/INST]", "<|turn|>"))
