"""Mix text sources to target weights without sorting the corpus.

Every document has a fixed hash.  A source is taken whole as often as its
target allows, and for the rest each document under a hash threshold is taken
once more.  The threshold comes from sums per source and hash bucket: the
buckets under the budget go in, and only the bucket on the boundary is looked
at again, in finer buckets.  A larger budget keeps all that a smaller took
but for documents of the last boundary bucket.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revsight.llm.tables import stored

BOUNDARY_ROWS = 1000  # a boundary bucket of at most so many documents is filled one by one
POSITION_BITS = 60
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words between ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(
    totals: list[tuple[str | None, int]], weights: tuple[float, ...], share: float, most: float
) -> dict[str | None, float]:
    """Split ``share`` of all words among the sources by weight.

    ``totals`` lists sources in order; the weights repeat along it.  No source
    gets more than ``most`` times its size, and what is over goes to the
    others by weight, until none is above.
    """
    weight = {s: float(weights[i % len(weights)]) for i, (s, _) in enumerate(totals)}
    room = {s: most * size for s, size in totals}
    left = min(share * sum(size for _, size in totals), sum(room.values()))
    targets: dict[str | None, float] = {}
    while len(targets) < len(totals):
        unit = left / sum(w for s, w in weight.items() if s not in targets)
        full = [s for s in weight if s not in targets and weight[s] * unit >= room[s]]
        for s in full:
            targets[s] = room[s]
            left -= room[s]
        if not full:
            targets |= {s: weight[s] * unit for s in weight if s not in targets}
    return targets


def mix(
    docs: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2.0,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """One row per document: how many of its words the mix takes.

    Sources in code-point order, the null source last, weigh ``weights`` in
    turn.  ``taken`` is ``times`` the document's size: documents go in whole,
    and some more than once.  Null and empty texts have size 0.  Rows
    that repeat an id are taken together.  An empty table gives no rows;
    other columns are not read.  Equal input gives an equal mix.

    The totals per source, one number each, pass through Spark's driver.
    """
    rows = stored(
        docs.select(
            F.col(key).alias("doc_id"),
            F.col(source).alias("source"),
            word_count(F.col(text)).alias("size"),
            F.shiftrightunsigned(F.xxhash64(F.lit("mix"), F.col(key)), 64 - POSITION_BITS).alias("position"),
        )
    )
    totals = [tuple(r) for r in rows.groupBy("source").agg(F.sum("size"), F.count(F.lit(1))).collect()]
    totals.sort(key=lambda t: (t[0] is None, (t[0] or "").encode("utf-8", "surrogatepass")))
    targets = source_targets([t[:2] for t in totals], weights, share, most)
    plans = []
    for name, size, count in totals:
        whole = int(targets[name] // size) if size else 0
        budget = round(targets[name] - whole * size)
        plans.append(Plan(name, size, targets[name], whole, 0, POSITION_BITS, budget, count))
    while any(p.crowded() for p in plans):
        plans = _narrowed(rows, plans)

    above = F.col("position") - F.col("low")
    placed = rows.join(_table(rows, plans), F.col("source").eqNullSafe(F.col("name"))).withColumn("above", above)
    # Without a budget nothing on the boundary adds a word, and the bucket may be the whole source.
    on_boundary = placed.where("budget > 0 and above >= 0 and above < shiftleft(1L, bits)")
    placed = placed.join(_fitting(on_boundary), F.col("doc_id").eqNullSafe(F.col("extra_id")), "left")
    once_more = (F.col("above") < 0) | F.coalesce("chosen", F.lit(False))
    times = F.col("whole") + once_more.cast("long")
    return placed.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * times).alias("taken"), times.alias("times")
    )


class Plan(NamedTuple):
    """How a source is taken: ``whole`` times, and once more up to a threshold.

    Documents whose position is under ``low`` are in; the next ``2 ** bits``
    positions hold ``docs`` documents, which share the ``budget`` that is left.
    """

    name: str | None
    source_size: int
    target: float
    whole: int
    low: int
    bits: int
    budget: int
    docs: int

    def crowded(self) -> bool:
        return self.budget > 0 and self.docs > BOUNDARY_ROWS and self.bits > 0

    def finer_bits(self) -> int:
        """Bits of the next, finer buckets: about a quarter of BOUNDARY_ROWS documents in each, 1024 buckets at most."""
        return max(0, self.bits - min(10, (4 * self.docs // BOUNDARY_ROWS).bit_length()))


def _table(rows: DataFrame, plans: list[Plan]) -> DataFrame:
    schema = "name string, source_size long, target double, whole long, low long, bits int, budget long, docs long"
    return rows.sparkSession.createDataFrame(plans, schema)


def _narrowed(rows: DataFrame, plans: list[Plan]) -> list[Plan]:
    """Look into the crowded boundary buckets and move each threshold to the finer bucket that holds it."""
    crowded = [p for p in plans if p.crowded()]
    finer = rows.sparkSession.createDataFrame(
        [(p.name, p.low, p.low + (1 << p.bits), p.finer_bits(), p.budget) for p in crowded],
        "name string, low long, high long, finer int, left long",
    )
    so_far = Window.partitionBy("name").orderBy("bucket")
    sums = (
        rows.join(finer, F.col("source").eqNullSafe(F.col("name")))
        .where((F.col("position") >= F.col("low")) & (F.col("position") < F.col("high")))
        .groupBy("name", "left", F.expr("shiftright(position - low, finer)").alias("bucket"))
        .agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("docs"))
        .withColumn("before", F.sum("words").over(so_far) - F.col("words"))
        .where("before <= left and before + words > left")
    )
    found = {r["name"]: r for r in sums.collect()}
    moved = []
    for p in plans:
        if p.crowded():
            r, bits = found[p.name], p.finer_bits()
            p = p._replace(low=p.low + (r["bucket"] << bits), bits=bits, budget=p.budget - r["before"], docs=r["docs"])
        moved.append(p)
    return moved


def _fitting(boundary: DataFrame) -> DataFrame:
    """The documents of each boundary bucket that fit its budget, taken in hash order."""
    waiting = boundary.groupBy("name", "budget", "position", "doc_id").agg(F.sum("size").alias("size"))
    in_order = F.array_sort(F.collect_list(F.struct("position", "doc_id", "size")))
    waiting = waiting.groupBy("name", "budget").agg(in_order.alias("docs"))
    chosen = F.aggregate(
        "docs",
        F.struct(F.col("budget").alias("left"), F.array().cast("array<long>").alias("ids")),
        lambda state, doc: F.when(
            doc["size"] <= state["left"],
            F.struct(
                (state["left"] - doc["size"]).alias("left"),
                F.concat(state["ids"], F.array(doc["doc_id"])).alias("ids"),
            ),
        ).otherwise(state),
        lambda state: state["ids"],
    )
    return waiting.select(F.explode(chosen).alias("extra_id"), F.lit(True).alias("chosen"))
