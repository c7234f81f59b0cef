"""Documents that the tests build, with the odd rows that real tables have."""

from __future__ import annotations

import random

import pytest

# Columns that share names with those the operators work with.
SCHEMA = "doc_id long, text string, source string, lang string, n_chars long, digest string, size int, block int, name int"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Build documents from (doc_id, text) or (doc_id, text, source) rows."""

    def make(rows):
        full = [(r[0], r[1], r[2] if len(r) > 2 else "s", None, 0, "x", 1, 2, 3) for r in rows]
        return spark.createDataFrame(full, SCHEMA)

    return make


@pytest.fixture(scope="session")
def odd_rows():
    """Made-up texts: random words with exact and near copies, nulls, empty, blank and long texts, repeated rows."""
    chance = random.Random(5)
    words = ["".join(chance.choices("abcdeé", k=chance.randint(1, 6))) for _ in range(400)]
    rows = []
    for i in range(60):
        text = " ".join(chance.choices(words, k=chance.choice([1, 3, 5, 40, 200])))
        rows.append((i, text))
    passage = " ".join(chance.choices(words, k=60))
    for i in range(60, 90):
        base = rows[chance.randrange(60)][1].split(" ")
        for _ in range(chance.randint(0, 3)):
            base[chance.randrange(len(base))] = chance.choice(words)
        rows.append((i, " ".join(base) + (" " + passage if i % 3 == 0 else "")))
    rows += [(90, None), (91, ""), (92, " \n\t "), (93, None), (94, "For " * 300), (95, " ".join(chance.choices(words, k=5000)))]
    rows += [rows[7], (None, rows[70][1])]
    return rows
