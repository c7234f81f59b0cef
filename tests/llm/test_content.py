"""Licences, articles, neighbours and toxicity on rows that the tests build."""

from __future__ import annotations

import random
import textwrap

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from revsight.llm import licenses, neighbours, toxicity
from revsight.llm.extraction import article_slots, extract_articles


def test_licences_are_found_whatever_their_form(spark, make_docs):
    known = licenses.known_licenses(spark)
    mit = known.where("license_id = 'MIT'").orderBy(F.length("text").desc()).first()["text"]
    rows = [
        (1, "Copyright (c) 2020 Someone\n\n" + mit.upper().replace("LICENSE", "LICENCE")),
        (2, "Some text.\nReleased under the MIT Licence.\nMore text.\nLicensed under the Apache License, Version 2.0."),
        (3, "Nothing is licensed under anything here."),
        (4, None),
        (5, ""),
        (6, "SPDX-License-Identifier: ISC"),
        (6, "SPDX-License-Identifier: ISC"),
        (None, mit),
    ]
    found = {r["doc_id"]: r for r in licenses.scan_licenses(make_docs(rows), known).collect()}
    assert len(found) == 7
    assert {i: r["license_id"] for i, r in found.items()} == {1: "MIT", 2: None, 3: None, 4: None, 5: None, 6: "ISC", None: "MIT"}
    assert found[2]["notices"] == ["Apache-2.0", "MIT"] and found[3]["n_notices"] == 0
    assert licenses.scan_licenses(make_docs([]), known).count() == 0


def test_licence_files_are_found_as_published(spark, make_docs):
    known = licenses.known_licenses(spark)
    full = [(r["license_id"], r["text"]) for r in known.where("length(text) > 400").orderBy("license_id", "text").collect()]
    assert {"Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "CC0-1.0"} <= {i for i, t in full if len(t) > 5000}
    heads = {"MIT": "The MIT License (MIT)", "ISC": "ISC License", "BSD-3-Clause": "BSD 3-Clause License"}
    rows, expected = [], {}
    for name, text in full:
        for width in (50, 65, 72, 73, 78, 79, 80):
            if len(text) < 5000:  # made-up holders
                text = "\n\n".join(textwrap.fill(p, width) for p in text.split("\n\n"))
                head = heads.get(name, "License") + "\n\nCopyright (c) 2020, Some One\nCopyright Another One\nAll rights reserved.\n\n"
            else:
                head = ""
                text = text.replace("\n\n", "\n" * (1 + width % 3))
            expected[len(rows)] = name
            rows.append((len(rows), head + text))
    found = licenses.scan_licenses(make_docs(rows), known).collect()
    assert {r["doc_id"]: r["license_id"] for r in found} == expected


PAGE = (
    "<!DOCTYPE html><html><head><title>Not this</title><style>p{{}}</style></head><body><nav><ul><li><a href='/'>Menu</a>"
    "</ul></nav><!-- no --><div class=\"ad\">Buy</div><article><h1>Head {0} &amp; more</h1><p><b>Bold <br>text<p>Next\n  "
    "line&#33;</p><script>var a='</p>';</script><aside>Side</aside><div class='comments'><p>First!</p></div></article>"
    "<footer>&copy; Host</footer></body></html>"
)


def test_articles_without_their_surroundings(spark):
    rows = [(i, f"http://a.example/{i}", PAGE.format(i)) for i in range(5)]
    rows += [(10, None, None), (11, "odd", ""), (12, "http://b.example/", "just text"), (13, "http://b.example/x", "<p>one<p>two</b>")]
    rows += [rows[0]]
    pages = spark.createDataFrame([(*r, "x", 1) for r in rows], "page_id long, url string, html string, host string, slots int")
    found = [(r["page_id"], r["text"], r["n_chars"]) for r in extract_articles(pages).collect()]
    expected = [(i, f"Head {i} & more\nBold text\nNext line!") for i in (0, 0, 1, 2, 3, 4)]
    expected += [(10, ""), (11, ""), (12, "just text"), (13, "one\ntwo")]
    assert sorted(found) == [(i, t, len(t)) for i, t in expected]
    assert extract_articles(pages.limit(0)).count() == 0


def test_template_texts_are_dropped_where_nothing_names_the_article(spark):
    page = (
        "<body><div><div>Home</div><div>About us</div></div><div><h1>Head {0}</h1><p>Text {0}</p></div>"
        "<p class=x>Closed on Mondays</p><ol class='comments'><li>Comment {0}</li></ol></body>"
    )
    rows = [(i, "http://a.example/", page.format(i)) for i in range(6)]
    rows += [(i, "http://b.example/", "<p>Same") for i in range(6, 10)] + [(i, "http://c.example/", "<p>Few") for i in (10, 11)]
    found = extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    expected = {i: f"Head {i}\nText {i}" for i in range(6)} | dict.fromkeys(range(6, 10), "Same") | {10: "Few", 11: "Few"}
    assert {r["page_id"]: r["text"] for r in found} == expected


def test_a_name_alone_does_not_discard_the_article(spark):
    """Made-up pages whose wrappers are named for what they have, and whose articles hold small boilerplate."""
    body = (
        "<h1>Head {0}</h1><p>Long text of page {0} that goes on for a while.</p>"
        "<div class='related-work'><p>Related work {0}</p></div>"
        "<p class='notice'>A notice<p>Last words {0}.</p><button>Share this</button><label>Your name</label>"
        "<span class='share'><span>Post</span> it</span><div class='comments'><p>Comment {0}</p></div>"
    )
    nav = "<nav><a href=/>Home {0}</a></nav>"
    wrappers = {
        "a": "<div class='wrap has-sidebar'>" + body + "</div>",
        "b": "<main class='no-sidebar'>" + body + "</main>",
        "c": "<div class='sidebar-layout'><article>" + body + "</article></div>",
        "d": "<div id='x'>" + body + "</div><div id='y'><p>Teaser {0}</p></div>",
    }
    rows = [(h, i, f"http://{h}.example/{i}", f"<body>{nav}{html}<footer>By us</footer></body>".replace("{0}", str(i)))
            for h, html in wrappers.items() for i in range(7 if h != "b" else 1)]
    pages = spark.createDataFrame([(f"{h}{i}", url, html) for h, i, url, html in rows], "page_id string, url string, html string")
    found = {r["page_id"]: r["text"] for r in extract_articles(pages).collect()}
    assert found == {
        f"{h}{i}": f"Head {i}\nLong text of page {i} that goes on for a while.\nRelated work {i}\nLast words {i}." for h, i, _, _ in rows
    }


def test_template_classes_must_nest():
    def element(path, vector, chars=0):
        return {"path": path, "pages": 5, "times": 5, "vector": vector, "chars": chars}

    template = [element("body", 1, 100), element("body\tdiv a", 1, 90), element("body\tdiv b", 1, 10)]
    assert article_slots(template) == ["body\tdiv a"]
    # An element around which nothing belongs to the template is no slot.
    assert article_slots([element("body", 1, 100), element("body\tdiv x\tdiv y", 2, 95)]) == ["body"]
    assert article_slots([]) == []


def test_neighbours_match_brute_force(spark):
    chance = np.random.default_rng(3)
    points = np.concatenate([chance.normal(size=(900, 12)), np.repeat(chance.normal(size=(1, 12)), 100, axis=0)])
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(2000, None), (2001, [0.0] * 12), (2002, [1.0, None]), (2003, [float("nan")] * 12), (2004, []), (2005, [1.0, 2.0])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    graph = neighbours.Graph(shard_rows=300)
    index = neighbours.build_index(vectors, "vec_id", "embedding", graph)
    asked = vectors.where("vec_id % 10 = 0")
    found = neighbours.search(index, asked, "vec_id", "embedding", 10, graph).toPandas()
    hits = 0
    for i in range(0, 1000, 10):
        away = np.sqrt(((points - points[i]) ** 2).sum(axis=1))
        best = [j for j in np.lexsort((np.arange(1000), away)) if j != i][:10]
        mine = found[found["query_id"] == i].sort_values("rank")
        assert mine["rank"].tolist() == list(range(1, 11))
        assert mine["score"].tolist() == pytest.approx(away[mine["vec_id"]].tolist(), abs=1e-12)
        hits += len(set(best) & set(mine["vec_id"]))
    assert hits >= 950
    assert not set(found["query_id"]) & {2000, 2001, 2002, 2003, 2004}
    # Equal vectors are all equally near: the smallest ids win.
    assert found[found["query_id"] == 950]["vec_id"].tolist() == list(range(900, 910))


def test_neighbours_of_repeated_ids_and_empty_tables(spark):
    schema = "vec_id long, embedding array<double>, dim int, shard int, asked int, ids int, query int"
    rows = [(1, [1.0]), (1, [5.0]), (2, [2.0]), (3, [4.5]), (None, [1.0])]
    vectors = spark.createDataFrame([(*r, 1, 1, 1, 1, 1) for r in rows], schema)
    index = neighbours.build_index(vectors, "vec_id", "embedding")
    found = neighbours.search(index, vectors.where("vec_id = 1"), "vec_id", "embedding").collect()
    assert sorted(tuple(r) for r in found) == [(1, 1, 2, 1.0), (1, 1, 3, 0.5), (1, 2, 2, 3.0), (1, 2, 3, 3.5)]
    none = neighbours.build_index(vectors.limit(0), "vec_id", "embedding")
    assert neighbours.search(none, vectors, "vec_id", "embedding").count() == 0
    assert neighbours.search(index, vectors.limit(0), "vec_id", "embedding").count() == 0


def _best_runs(weights):
    """All maximal scoring runs by their definition: take the best run, then look left and right of it."""
    if not any(w > 0 for w in weights):
        return []
    runs = [(sum(weights[i:j]), i - j, i, j) for i in range(len(weights)) for j in range(i + 1, len(weights) + 1)]
    best, _, i, j = max(runs, key=lambda r: (r[0], r[1]))
    return [*_best_runs(weights[:i]), best, *_best_runs(weights[j:])]


def test_segments_match_their_definition():
    chance = random.Random(2)
    for _ in range(200):
        at = sorted(chance.sample(range(14), chance.randint(1, 8)))
        gain = [chance.choice([-2.25, -1.5, 0.75, 1.5, 3.125]) + chance.random() / 100 for _ in at]
        weights = [-0.5] * 14
        for i, g in zip(at, gain):
            weights[i] = g
        found = toxicity.segments(np.array(at), np.array(gain), -0.5)
        assert found == pytest.approx(_best_runs(weights))


def test_every_toxic_passage_of_a_long_text_is_found():
    # Made-up words stand in for insults.
    insults = [f"zork{i}" for i in range(8)]
    model = toxicity.Model(dict.fromkeys(insults, 2.0), -0.05, 1.0, 0.05, 1.0, 0.0)
    calm = ["calm"] * 1000
    single = [w for insult in insults for w in (insult, *calm)]
    assert toxicity.evidence(" ".join(single), model) == (0.0, 0)
    assert toxicity.evidence(" ".join(single + insults + calm), model)[1] == 1
    assert toxicity.evidence(" ".join(single + insults + calm + insults), model)[1] == 2
    assert toxicity.evidence(" ".join((["zork1"] + ["calm"] * 20) * 500), model) == (0.0, 0)


def test_toxicity_is_learned_and_holds_on_unseen_texts(spark):
    # Made-up words; three of them stand in for insults.
    chance = random.Random(4)
    words = ["".join(chance.choices("abcdefgh", k=5)) for _ in range(300)]
    rows = []
    for i in range(600):
        text = chance.choices(words, k=chance.randint(20, 80))
        toxic = int(i % 5 == 0)
        for _ in range(4 * toxic):
            text.insert(chance.randrange(len(text)), chance.choice(["zork", "Zirk,", "ZURK"]))
        rows.append((i, " ".join(text), toxic))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    odd = spark.createDataFrame([(601, None, None), (602, "", 0), (None, "zork", None)], docs.schema)
    model = toxicity.fit(docs.where("doc_id < 400").unionByName(odd))
    scored = toxicity.score(docs.unionByName(odd), model).toPandas()
    assert len(scored) == 603 and scored["score"].between(0, 1).all()
    unseen = scored[(scored["doc_id"] >= 400) & (scored["doc_id"] < 600)]
    right = (unseen["score"] >= 0.5) == (unseen["doc_id"] % 5 == 0)
    assert right.mean() >= 0.97
    assert (scored[scored["doc_id"].isin([601, 602])]["score"] < 0.5).all()
    assert toxicity.score(docs.limit(0), model).count() == 0


def test_without_labels_every_text_scores_alike(spark, make_docs):
    empty = spark.createDataFrame([], "text string, toxic int")
    scores = toxicity.score(make_docs([(1, "a"), (2, None)]), toxicity.fit(empty)).collect()
    assert {r["score"] for r in scores} == {0.5}


def test_without_labels_no_document_is_dropped(spark, make_docs, tmp_path):
    docs = make_docs([(1, "a"), (2, None)])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)).count() == 2
