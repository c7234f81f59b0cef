"""The filter audit against a count of every document in every order."""

import re
from collections import Counter
from itertools import permutations

from revsight.llm.filter_audit import audit_filters

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def fails(rows):
    """The filters that each document fails, judged one by one."""
    found = []
    for key, text, _ in rows:
        text = text or ""
        words = WORD.findall(text)
        failed = set()
        if len(words) < 50:
            failed.add("A")
        if 100 * len(set(words)) < 65 * len(words):
            failed.add("B")
        if 100 * len(re.findall("[A-Z]", text)) > 5 * len(text):
            failed.add("C")
        if re.search(r"[#$%&*|]", text):
            failed.add("D")
        if any((other or "") == text and k < key for k, other, _ in rows if k is not None and key is not None):
            failed.add("E")
        found.append(failed)
    return found


def test_equals_a_count_of_every_document(spark, make_docs, odd_rows):
    """Made-up texts, some with capitals, symbols or copies under another source."""
    rows = [(k, t, ["web", "book", None, ""][i % 4]) for i, (k, t) in enumerate(odd_rows)]
    rows += [(200 + i, rows[i % 9][1], "web") for i in range(30)]
    rows += [(300, " ".join(f"Word{i}" for i in range(60)), "book"), (301, " ".join(f"w{i}" for i in range(60)) + " 5% #", "book")]
    rows += [(302, "\x0b\x0c a\x85b  ", "web"), (303, "\U0001f600 A", None)]
    labels = {r[0]: (r[0] % 2, int(r[0] % 3 == 0)) for r in rows if r[0] is not None and r[0] % 5}
    table = spark.createDataFrame([(k, *v) for k, v in labels.items()] + [(None, 1, 1), (5, None, None)], "doc_id long, quality int, toxic int")
    found = {(r.part, r.filter_order, r.step): r for r in audit_filters(make_docs(rows), table).collect()}

    expected, shapley = {}, Counter()
    failed = fails(rows)
    for part in {r[2] or "" for r in rows}:
        docs = [(f, labels.get(r[0], (0, 0))) for r, f in zip(rows, failed) if (r[2] or "") == part]
        for order in map("".join, permutations("ABCDE")):
            left = docs
            for step, name in enumerate(order, 1):
                here = [d for d in left if name in d[0]]
                left = [d for d in left if name not in d[0]]
                all_fails = sum(name in d[0] for d in docs)
                unique = sum(d[0] == {name} for d in docs)
                shapley[part, name] += len(here)
                expected[part, order, step] = (
                    len(left), len(here), all_fails - len(here), unique, sum(d[1][0] for d in here), sum(d[1][1] for d in here)
                )
    assert set(found) == set(expected)
    for at, row in found.items():
        got = (row.kept, row.removed, row.redundant, row.unique_fails, row.good_lost, row.toxic_lost)
        assert got == expected[at], at
        assert row.shapley == shapley[at[0], at[1][at[2] - 1]]


def test_empty_documents_give_no_rows(spark, make_docs):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_filters(make_docs([]), labels).count() == 0
