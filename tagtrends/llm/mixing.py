"""Mixing sources to target weights, by hash thresholds found in histograms.

Each source gets a share of the corpus in proportion to its weight. A source that is too small for
its share is repeated, a source that is too large is thinned out. Which documents stay is decided by
comparing a hash of the document id with a threshold per source, so nothing is sorted: words are
summed by (source, hash bucket), the cumulated sums show the bucket in which the budget runs out,
and only that bucket is divided further.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tagtrends.llm.tables import WORD, saved

#: Bits of the hash that one histogram resolves. Two of them tell 16 million parts of a source apart.
BITS = 12


def word_count(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def hash_part(id_column: Column, level: int) -> Column:
    """The ``level``-th group of ``BITS`` bits of the document's hash."""
    return F.shiftrightunsigned(F.xxhash64(id_column), 64 - BITS * level).bitwiseAND(F.lit((1 << BITS) - 1))


def source_targets(sources: DataFrame, weights: tuple[float, ...], max_repeats: int) -> DataFrame:
    """(source, source_size) with the words each source should give (``target``).

    Sources in code-point order, null last, take the weights in turn. A target is at most
    ``max_repeats`` times the source's size; what a capped source leaves is shared by the others.
    In order of cap per weight, the common level is the highest one that any split into capped and
    free sources gives. The table has one row per source.
    """
    everything = Window.orderBy("fills_at", "position")
    ranked = (
        sources.withColumn("position", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
        .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("position") - 1) % len(weights) + 1))
        .withColumn("cap", F.col("source_size") * F.lit(float(max_repeats)))
        .withColumn("fills_at", F.col("cap") / F.col("weight"))
    )
    capped = F.coalesce(F.sum("cap").over(everything.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    free_weight = F.sum("weight").over(everything.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(Window.partitionBy())
    return (
        ranked.withColumn("level", (total - capped) / free_weight)
        .withColumn("level", F.max("level").over(Window.partitionBy()))
        .select("source", "source_size", F.least(F.col("level") * F.col("weight"), F.col("cap")).alias("target"))
    )


def _boundary(rows: DataFrame, budgets: DataFrame, level: int) -> DataFrame:
    """Per source: the part of the hash in which the budget runs out (``cut``), and what is left of the budget there."""
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    histogram = rows.groupBy("source", F.col(f"part{level}").alias("part")).agg(F.sum("size").alias("words"))
    cumulated = histogram.withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0)))
    return (
        budgets.alias("b").join(cumulated.alias("c"), F.col("b.source").eqNullSafe(F.col("c.source")))
        .where((F.col("c.before") <= F.col("b.left")) & (F.col("b.left") < F.col("c.before") + F.col("c.words")))
        .select("b.source", F.col("c.part").alias("cut"), (F.col("b.left") - F.col("c.before")).alias("left"), F.col("c.words").alias("words"))
    )


def mixing_plan(rows: DataFrame, weights: tuple[float, ...], max_repeats: int) -> DataFrame:
    """One row per source: its target, how often all its documents are taken, and up to which hash once more."""
    sources = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_repeats)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    sources = saved(sources.withColumn("times", F.floor(rate)).withColumn("left", F.col("target") - F.col("times") * F.col("source_size")), "mix-sources")
    first = saved(_boundary(rows, sources, 1), "mix-cut")
    inside = rows.alias("r").join(first.alias("f"), F.col("r.source").eqNullSafe(F.col("f.source")) & (F.col("r.part1") == F.col("f.cut"))).select("r.*")
    second = _boundary(inside, first, 2)
    # the last part is taken when that brings the source nearer to its target
    last = F.when(F.col("left") * 2 >= F.col("words"), F.col("cut") + 1).otherwise(F.col("cut"))
    second = second.select(F.col("source").alias("s2"), last.alias("cut2"))
    plan = (
        sources.join(first.select(F.col("source").alias("s1"), F.col("cut").alias("cut1")), F.col("source").eqNullSafe(F.col("s1")), "left")
        .join(second, F.col("source").eqNullSafe(F.col("s2")), "left")
    )
    return saved(plan.select("source", "source_size", "target", "times", "cut1", "cut2"), "mix-plan")


def copies(plan_prefix: str, part1: Column, part2: Column) -> Column:
    """How often a document is taken under its source's plan."""
    at = lambda name: F.col(f"{plan_prefix}.{name}")
    once_more = (part1 < at("cut1")) | ((part1 == at("cut1")) & (part2 < at("cut2")))
    return (at("times") + F.coalesce(once_more, F.lit(False)).cast("int")).cast("int")


def _sized(docs: DataFrame, id_column: str, text_column: str, source_column: str) -> DataFrame:
    key = F.col(id_column)
    return saved(
        docs.select(
            key.alias("id"), F.col(source_column).alias("source"), word_count(F.col(text_column)).alias("size"),
            hash_part(key, 1).alias("part1"), hash_part(key, 2).alias("part2"),
        ),
        "mix-sizes",
    )


def mix_report(docs: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0), max_repeats: int = 3,
               id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """What the mix takes of every document.

    Returns ``id``, ``size`` (words), ``source_size``, ``target`` (words wanted from its source), ``copies``
    and ``taken`` (words, repeats counted). A null or empty text has size 0, and a null source is a
    source of its own. Documents with the same id are taken alike. An empty table gives no rows.
    """
    rows = _sized(docs, id_column, text_column, source_column)
    plan = mixing_plan(rows, weights, max_repeats)
    return (
        rows.alias("r").join(plan.alias("p"), F.col("r.source").eqNullSafe(F.col("p.source")))
        .select("r.id", "r.size", "p.source_size", "p.target", copies("p", F.col("r.part1"), F.col("r.part2")).alias("copies"))
        .withColumn("taken", F.col("size") * F.col("copies"))
    )


def mix(docs: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0), max_repeats: int = 3,
        id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """The mixed corpus: the rows of ``docs``, each as often as the mix takes it, with unchanged columns."""
    plan = mixing_plan(_sized(docs, id_column, text_column, source_column), weights, max_repeats)
    key, wanted = F.col(f"d.{id_column}"), [F.col(f"d.{name}") for name in docs.columns]
    taken = docs.alias("d").join(plan.alias("p"), F.col(f"d.{source_column}").eqNullSafe(F.col("p.source"))).select(
        F.struct(*wanted).alias("row"), copies("p", hash_part(key, 1), hash_part(key, 2)).alias("copies")
    )
    return taken.where("copies > 0").select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("row.*")
