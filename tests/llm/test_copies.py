"""Exact copies, near copies and repeated strings against brute force."""

from __future__ import annotations

import hashlib
import re

import pytest

from revsight.llm import blocks
from revsight.llm.exact_copies import exact_copies
from revsight.llm.near_copies import join_near_copies
from revsight.llm.repeats import kept_digests, remove_repeats


@pytest.fixture
def small_blocks(monkeypatch):
    """Spread even small tables over several blocks."""
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 20_000)


@pytest.mark.parametrize("keep_largest", [True, False])
def test_exact_copies_match_grouping_by_text(make_docs, odd_rows, keep_largest):
    found = exact_copies(make_docs(odd_rows), keep_largest=keep_largest, rows_per_run=7, fan_in=2).collect()
    groups = {}
    for doc_id, text in odd_rows:
        groups.setdefault(text or "", []).append(doc_id)
    pick = max if keep_largest else min
    expected = []
    for doc_id, text in odd_rows:
        ids = [i for i in groups[text or ""] if i is not None]
        keep = pick(ids) if ids else None
        digest = hashlib.sha256((text or "").encode()).hexdigest()
        expected.append((doc_id, keep, len(groups[text or ""]), doc_id == keep, digest))
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def _shingles(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def test_near_copies_match_all_pairs(make_docs, odd_rows, small_blocks):
    rows = [r for r in odd_rows if r[0] is not None]
    found = {r["doc_id"]: r for r in join_near_copies(make_docs(rows)).collect()}
    sets = {i: _shingles(t) for i, t in rows}
    component = {i: i for i in sets}
    for i in sorted(sets):
        for j in sorted(sets):
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                old, new = sorted((component[i], component[j]), reverse=True)
                component = {k: new if c == old else c for k, c in component.items()}
    assert len(set(component.values())) < len(component) - 5
    assert {i: r["component_id"] for i, r in found.items()} == component
    assert {i: r["n_shingles"] for i, r in found.items()} == {i: len(s) for i, s in sets.items()}


def test_near_copies_with_a_null_id(make_docs, odd_rows, small_blocks):
    found = join_near_copies(make_docs(odd_rows)).collect()
    assert len(found) == len(odd_rows)


def test_rows_that_share_an_id_share_its_links(make_docs):
    one, two, alone = ([f"{name}{i}" for i in range(60)] for name in "abc")
    rows = [(5, one), (5, two), (5, alone), (2, [*one, "end"]), (3, [*two, "end"]), (4, ["other", "words"]), (None, [*two, "ends"])]
    found = join_near_copies(make_docs([(i, " ".join(words)) for i, words in rows])).collect()
    assert {(r["doc_id"], r["component_id"]) for r in found} == {(5, None), (2, None), (3, None), (4, 4), (None, None)}
    found = join_near_copies(make_docs([(i, " ".join(words)) for i, words in rows if i])).collect()
    assert {(r["doc_id"], r["component_id"]) for r in found} == {(5, 2), (2, 2), (3, 2), (4, 4)}
    assert len(found) == 6


def test_large_neighbourhood_is_compared_in_parts(make_docs, monkeypatch):
    from revsight.llm import near_copies

    monkeypatch.setattr(near_copies, "TREE_ROWS", 8)
    base = [f"w{i}" for i in range(60)]
    rows = [(i, " ".join([*base, f"end{i}"])) for i in range(40)] + [(99, "alone among all these many words")]
    found = {r["doc_id"]: r["component_id"] for r in join_near_copies(make_docs(rows)).collect()}
    assert found == {i: 0 for i in range(40)} | {99: 99}


def _without_repeats(rows, length):
    seen, out = set(), []
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, (r[1] or "").encode())):
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - length + 1):
            if data[i : i + length] in seen:
                gone[i : i + length] = [True] * length
            seen.add(data[i : i + length])
        kept = bytes(c for c, g in zip(data, gone) if not g)
        spans = sum(g and (i == 0 or not gone[i - 1]) for i, g in enumerate(gone))
        out.append((doc_id, len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return out


@pytest.mark.parametrize(("length", "short"), [(100, 32), (50, 20)])
def test_repeats_match_brute_force(make_docs, odd_rows, small_blocks, length, short):
    found = kept_digests(remove_repeats(make_docs(odd_rows), length=length, short=short)).collect()
    assert sorted(map(tuple, found), key=str) == sorted(_without_repeats(odd_rows, length), key=str)


def test_empty_tables_give_no_rows(make_docs):
    empty = make_docs([])
    assert exact_copies(empty).count() == 0
    assert join_near_copies(empty).count() == 0
    assert remove_repeats(empty).count() == 0
