"""Extract the main text of web pages with a template deduced for each host.

Pages of one host come from one template.  An element of it stands on all
pages alike: elements that occur equally often on every page form a class, and
classes that are frequent and nest in one another make up the template.  What
varies from page to page fills the template's slots.  The article is the slot
named as such, or else the one that holds most of the varying text.

Names only help to choose: a section that holds most of a page's text is not
dropped for being called a sidebar.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from hashlib import blake2b
from html import unescape
from itertools import chain

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revsight.llm.tables import stored

SLICES = 64
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|select|svg|iframe|object|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*)>"
    r"|<[!?][^>]*>",
    re.S | re.I,
)
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

# Elements that flow inside a line of text; all others begin and end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rt rp s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
LEAST_PAGES = 3  # what stands on fewer pages of a host is not its template's
MOST = 0.6  # share of a host's varying text that a slot without a telling name must hold
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
SECTIONS = frozenset(
    "article aside body button details dialog div dl fieldset footer form head header label main menu nav ol section ul".split()
)
BOILERPLATE_TAGS = frozenset("aside button dialog fieldset footer form head header label menu nav".split())
# Words in the names of sections that hold no article, whatever their length.
ALWAYS_BOILERPLATE = re.compile(
    r"(?:^|[\s_-])(?:ad|ads|advert\w*|comments?|consent|cookies?|disqus|footer|newsletter|repl(?:y|ies)|sponsor\w*|subscribe)(?:$|[\s_-])",
    re.I,
)
# Words in the names of sections that hold none either, unless most of the text stands there.
OFTEN_BOILERPLATE = re.compile(
    r"(?:^|[\s_-])(?:banner|breadcrumbs?|header|masthead|menu|modal|nav\w*|notices?|pagination|popup|promo\w*|"
    r"related(?=$|\s|[_-](?:articles|links|pages|posts|stories))|search|share|sharing|sidebar|social|toolbar|widget)(?:$|[\s_-])",
    re.I,
)
ABOUT_THE_PAGE = re.compile(r"(?:^|(?<=\s))(?:has|hide|no|show|with|without)[_-][\w-]+", re.I)  # such as has-sidebar


def _parts(html: str) -> Iterator[tuple[str, tuple[str, ...], str]]:
    """Walk a page: ("text", path, text), ("open", path, tag) and ("block", path, tag).

    The path names the open sections, outermost first, each as its tag and its
    class, id and role.  Other elements count as sections if their names tell
    of boilerplate.  Sections left open end with the section around them, and
    a paragraph ends where the next block begins.
    """
    path: list[str] = []
    at = 0
    for found in MARKUP.finditer(html):
        if found.start() > at:
            yield "text", tuple(path), html[at : found.start()]
        at = found.end()
        tag = (found[3] or "").lower()
        if not tag:
            continue
        if found[2]:
            depth = max((i for i, name in enumerate(path) if name.partition(" ")[0] == tag), default=None)
            if depth is not None:
                del path[depth:]
        else:
            if path and path[-1].partition(" ")[0] == "p" and tag not in INLINE:
                path.pop()
            names = " ".join(a or b or c for a, b, c in NAMED.findall(found[4])) if found[4] else ""
            names = " ".join(re.sub(r"\d+", "#", ABOUT_THE_PAGE.sub("", names)).split())
            if tag not in VOID and not found[4].endswith("/"):
                told = names and (ALWAYS_BOILERPLATE.search(names) or OFTEN_BOILERPLATE.search(names))
                # Elements of the same tag inside are followed too, to know which of them an end tag closes.
                if tag in SECTIONS or told or any(name.partition(" ")[0] == tag for name in path):
                    path.append(f"{tag} {names}".strip())
            yield "open", tuple(path), tag
        if tag not in INLINE:
            yield "block", tuple(path), tag
    if at < len(html):
        yield "text", tuple(path), html[at:]


def _host(url: Column) -> Column:
    return F.coalesce(F.lower(F.regexp_extract(url, r"^\w+://([^/?#]*)", 1)), F.lit(""))


def _blocks(parts: Iterable[tuple[str, tuple[str, ...], str]]) -> list[tuple[tuple[str, ...], str]]:
    """The blocks of text outside of sections that never hold an article, each with its path."""
    kept: dict[tuple[str, ...], bool] = {}
    blocks: list[tuple[tuple[str, ...], str]] = []
    line: list[str] = []
    at: tuple[str, ...] = ()
    for kind, path, text in chain(parts, [("block", (), "")]):
        if kind == "text":
            if path not in kept:
                kept[path] = not any(_never_article(section) for section in path)
            if kept[path]:
                line.append(text)
                at = path
        elif kind == "open" and text == "br":
            line.append(" ")
        elif kind == "block" and line:
            if clean := " ".join(unescape("".join(line)).split()):
                blocks.append((at, clean))
            line = []
    return blocks


def _never_article(section: str) -> bool:
    tag, _, names = section.partition(" ")
    return tag in BOILERPLATE_TAGS or tag != "body" and bool(ALWAYS_BOILERPLATE.search(names))


def _may_be_boilerplate(section: str) -> bool:
    tag, _, names = section.partition(" ")
    return tag != "body" and bool(OFTEN_BOILERPLATE.search(names))


def _own_text(blocks: list[tuple[tuple[str, ...], str]]) -> list[tuple[tuple[str, ...], str]]:
    """The blocks but for those in sections named as boilerplate that hold less than half of the text."""
    held: Counter = Counter()
    for path, text in blocks:
        for depth, section in enumerate(path, 1):
            if _may_be_boilerplate(section):
                held[path[:depth]] += len(text)
    half = sum(len(text) for _, text in blocks) / 2
    dropped = {path for path, size in held.items() if size < half}
    return [(path, text) for path, text in blocks if not any(path[:d] in dropped for d in range(1, len(path) + 1))]


def _digest(text: str) -> str:
    return blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).hexdigest()


def deduce_templates(pages: DataFrame) -> DataFrame:
    """One row per host: the paths of the template's slots that hold the article, and the digests of its texts.

    ``pages`` has page, a number for each page, host and html.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows: dict[tuple, list[int]] = {}
            for page, host, html in zip(batch["page"], batch["host"], batch["html"]):
                parts = list(_parts(html))
                tokens = Counter(("\t".join(path), tag, "", 0) for kind, path, tag in parts if kind == "open")
                tokens.update(("\t".join(path), "", _digest(text), len(text)) for path, text in _own_text(_blocks(parts)))
                tokens["", "", "", 0] = 1  # stands for the page itself
                for token, times in tokens.items():
                    seen = rows.setdefault((host, *token), [0, 0, 0])
                    seen[0] += 1
                    seen[1] += times
                    seen[2] += hash((int(page), times)) & 0xFFFFFFFFFF  # equal sums stand for equal counts on every page
            names = ["host", "path", "tag", "digest", "chars", "pages", "times", "vector"]
            yield pd.DataFrame([(*token, *seen) for token, seen in rows.items()], columns=names)

    tokens = pages.mapInPandas(
        count, "host string, path string, tag string, digest string, chars long, pages long, times long, vector long"
    )
    tokens = tokens.groupBy("host", "path", "tag", "digest", "chars").agg(
        F.sum("pages").alias("pages"), F.sum("times").alias("times"), F.sum(F.col("vector").cast("decimal(38,0)")).alias("vector")
    )
    tokens = stored(tokens)
    size = tokens.where("tag = '' and digest = ''").select("host", F.col("pages").alias("all_pages"))
    tokens = tokens.join(size, "host").withColumn("frequent", F.expr(f"2 * pages >= all_pages and pages >= {LEAST_PAGES}"))

    elements = tokens.where("tag != '' and frequent").groupBy("host", "path", "pages", "times", "vector").agg(
        F.collect_set("tag").alias("tags")
    )
    texts = tokens.where("digest != ''")
    varying = texts.where("not frequent").groupBy("host", "path").agg(F.sum(F.expr("chars * times")).alias("chars"))
    sections = F.split("path", "\t")
    around = F.transform(F.sequence(F.lit(1), F.size(sections)), lambda n: F.array_join(F.slice(sections, 1, n), "\t"))
    held = varying.select("host", F.explode(around).alias("path"), "chars").groupBy("host", "path").agg(F.sum("chars").alias("chars"))
    template = elements.join(held, ["host", "path"], "left").groupBy("host").agg(
        F.collect_list(F.struct("path", "pages", "times", "vector", F.coalesce("chars", F.lit(0)).alias("chars"))).alias("elements")
    )
    repeated = texts.where("frequent").groupBy("host").agg(F.collect_set("digest").alias("texts"))
    slots = F.pandas_udf(_article_slots, "array<string>")
    return template.select("host", slots(F.to_json("elements")).alias("slots")).join(repeated, "host", "full")


def _article_slots(hosts: pd.Series) -> pd.Series:
    """The paths of each template's article slots; none if nothing tells them from the rest."""
    return hosts.map(lambda elements: article_slots(json.loads(elements)))


def article_slots(elements: list[dict]) -> list[str]:
    """The article slots of a template, given its frequent elements.

    Elements that occur equally often on every page form a class.  A class is
    valid if the sections around its elements belong to valid classes.
    """
    classes: dict[tuple, set[str]] = {}
    held = {}
    for e in elements:
        classes.setdefault((e["pages"], e["times"], e["vector"]), set()).add(e["path"])
        held[e["path"]] = e["chars"]
    template = {""}
    for paths in sorted(classes.values(), key=lambda c: min(p.count("\t") for p in c)):
        if all(p.rpartition("\t")[0] in template | paths for p in paths):
            template |= paths
    total = max((held.get(p, 0) for p in template), default=0)
    free = [p for p in template if p and not any(map(_never_article, p.split("\t")))]
    named = [p for p in free if _is_article(p.split("\t")[-1]) and held.get(p, 0) > 0]
    if named:
        # Of nested article sections the outermost is the slot.
        return sorted(p for p in named if not any(p.startswith(q + "\t") for q in named))
    most = [p for p in free if held.get(p, 0) >= MOST * total > 0]
    return [max(most, key=lambda p: (p.count("\t"), p))] if most else []


def _is_article(section: str) -> bool:
    tag, _, names = section.partition(" ")
    return tag in ("article", "main") or "main" in names.split()


def article_text(html: str, slots: list[str], repeated: set[str]) -> str:
    """The text in a page's article slots, one line per block.

    A page that has none of the host's slots gives its text outside of
    boilerplate sections without what is ``repeated`` by the template; if the
    template has all its text, it keeps it.
    """
    blocks = _own_text(_blocks(_parts(html)))
    in_slot = [b for b in blocks if any(("\t".join(b[0]) + "\t").startswith(slot + "\t") for slot in slots)]
    article = [text for path, text in in_slot or blocks if any(map(_is_article, path))]
    own = article or [text for _, text in in_slot or blocks if _digest(text) not in repeated]
    return "\n".join(own or [text for _, text in blocks])


def extract_articles(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """One row per page: key, url, text and n_chars, its code points.

    White space inside a block becomes one space; blocks are joined by a line
    break.  Null html gives an empty text, and so does a page without any.
    Pages with a null or odd url share one template.  Repeated rows each get
    a row.  An empty table gives no rows; other columns are not read.
    """
    rows = pages.select(
        F.col(key).alias("page_id"),
        F.col(url).alias("url"),
        _host(F.col(url)).alias("host"),
        F.coalesce(F.col(html), F.lit("")).alias("html"),
    )
    page = F.xxhash64("page_id", "html")
    templates = stored(deduce_templates(rows.select(page.alias("page"), "host", "html")))
    # A host may have a large share of all pages, so its template goes to several places.
    templates = templates.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(SLICES - 1))))
    rows = rows.withColumn("slice", F.pmod(page, F.lit(SLICES)).cast("int"))

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            slots, texts = (batch[c].map(lambda s: [] if s is None else list(s)) for c in ("slots", "texts"))
            batch["text"] = [article_text(h, s, set(t)) for h, s, t in zip(batch["html"], slots, texts)]
            batch["n_chars"] = batch["text"].str.len().astype("int64")
            yield batch[["page_id", "url", "text", "n_chars"]]

    kind = dict(rows.dtypes)["page_id"]
    return rows.join(templates, ["host", "slice"], "left").mapInPandas(
        extract, f"page_id {kind}, url string, text string, n_chars long"
    )
