"""Approximate nearest neighbours on shifted space-filling curves.

Vectors are projected to a few dimensions, shifted, and put in the order in which a Hilbert curve
visits them; near vectors tend to be near on the curve. Several projections and shifts give several
orders. Spark range-partitions each order, a query meets the vectors in a window around its own
place, and the windows' best hits are merged by their exact distances.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window, functions as F

from tagtrends.llm.hilbert import hilbert_keys
from tagtrends.llm.tables import map_rows, saved

AXES = 8
#: Vectors of an order that a task compares at once.
BLOCK = 4096


def _usable(vector: Column) -> Column:
    """Not null, of finite numbers only, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _curve_keys(orders: int, mean: np.ndarray, spread: float):
    """Each vector's place on every curve. A grid covers four standard deviations; what lies outside counts as its edge."""
    axes = max(1, min(AXES, len(mean)))
    bits = min(16, 60 // axes)

    def run(ids, vectors):
        centred, out = np.array(vectors, np.float64) - mean, {"id": [], "curve": [], "place": []}
        for curve in range(orders):
            random = np.random.default_rng(curve)
            projection = np.linalg.qr(random.normal(size=(len(mean), axes)))[0]
            inside = np.clip(0.5 + centred @ projection / (8 * spread), 0, 1 - 1e-9)
            cells = ((inside + random.random(axes)) * (1 << (bits - 1))).astype(np.uint64)
            out["id"] += ids
            out["curve"] += [curve] * len(ids)
            out["place"].append(hilbert_keys(cells, bits).astype(np.int64))
        out["place"] = np.concatenate(out["place"])
        return out

    return run


def _numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    part, at = TaskContext.get().partitionId(), 0
    for batch in batches:
        numbers = pa.array(np.arange(at, at + batch.num_rows))
        at += batch.num_rows
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("curve"), pa.array([part] * batch.num_rows, pa.int32()), numbers], names=["id", "curve", "part", "number"])


def _ranked(places: DataFrame) -> DataFrame:
    """(``id``, ``curve``, ``rank``): the place in each order, counted from 0 over sorted partitions."""
    order = places.repartitionByRange("curve", "place", "id").sortWithinPartitions("curve", "place", "id")
    order = saved(order.mapInArrow(_numbered, "id long, curve int, part int, number long"), "curve-order")
    parts = order.groupBy("curve", "part").agg(F.min("number").alias("least"), F.count(F.lit(1)).alias("rows"))
    before = F.coalesce(F.sum("rows").over(Window.partitionBy("curve").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = saved(parts.select("curve", "part", (before - F.col("least")).alias("shift")), "curve-parts")
    return order.join(parts, ["curve", "part"]).select("id", "curve", (F.col("number") + F.col("shift")).alias("rank"))


def _nearest(k: int):
    def run(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(vectors):
            return pd.DataFrame({"query": [], "id": [], "score": []})
        vectors = vectors.sort_values("found")
        ids, x = vectors["found"].to_numpy(), np.vstack(vectors["value"]).astype(np.float64)
        out = []
        for query, vector in zip(queries["id"], queries["vector"]):
            score = np.sqrt(((x - np.asarray(vector, np.float64)) ** 2).sum(axis=1))
            best = np.argsort(score, kind="stable")[:k]
            out.append(pd.DataFrame({"query": query, "id": ids[best], "score": score[best]}))
        return pd.concat(out)

    return run


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10, orders: int = 16, reach: float = 0.07,
                       id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``k`` nearest vectors found for each query row, by Euclidean distance.

    Returns (``query``, ``rank``, ``id``, ``score``), ties by id. A query sees in each of the ``orders`` the share
    ``reach`` of all vectors on either side. How much is needed depends on the data: clustered vectors
    need little, while for evenly spread ones in many dimensions, where the nearest is hardly nearer than
    the rest, the windows have to cover most of the table.

    Vectors that are null, zero, or hold null or non-finite numbers take no part, nor do those of another length
    than most. Of equal vectors only the first ``k`` + 1 by id are compared, which no result can miss, and
    equal queries are searched once. Ids are integers.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"), is_query.alias("asks")).where(F.col("id").isNotNull() & _usable(F.col("vector")))
    length = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    rows = rows.where(F.size("vector") == (length["length"] if length else 0))
    same = Window.partitionBy("vector").orderBy("id")
    index = saved(rows.select("id", "vector", F.row_number().over(same).alias("copy")).where(F.col("copy") <= k + 1), "neighbour-vectors")
    asked = saved(rows.where("asks").select(F.col("id").alias("query"), "vector"), "neighbour-queries")
    # one search for each different query vector, in the name of its first copy
    first = saved(index.where("copy = 1").join(asked.select("vector").distinct(), "vector").select("id", "vector"), "neighbour-searches")

    moments = index.select(F.posexplode("vector").alias("axis", "x")).groupBy("axis").agg(F.avg("x").alias("mean"), F.var_pop("x").alias("var")).orderBy("axis").collect()
    spread = float(np.sqrt(np.mean([row["var"] for row in moments]))) if moments else 0.0
    curves = _curve_keys(orders, np.array([row["mean"] for row in moments]), spread or 1.0)
    ranked = saved(_ranked(map_rows(index.select("id", "vector"), curves, "id long, curve int, place long", rows=2000)), "neighbour-ranks")

    window = max(k + 1, int(np.ceil(reach * index.count())))
    block = lambda rank: F.floor(rank / BLOCK).cast("long")
    # a block is met by the queries of its surroundings; the more there are, the more tasks share them
    shares = max(1, int(np.ceil(first.count() * min(1.0, 2 * reach) / BLOCK)))
    candidates = ranked.join(index.select("id", "vector"), "id").select(
        F.col("curve").alias("order"), block(F.col("rank")).alias("part"), F.explode(F.sequence(F.lit(0), F.lit(shares - 1))).alias("slice"), F.col("id").alias("found"), F.col("vector").alias("value"))
    around = F.sequence(block(F.greatest(F.col("rank") - window, F.lit(0))), block(F.col("rank") + window))
    searches = ranked.join(first, "id").select("curve", F.explode(around).alias("block"), F.pmod(F.xxhash64("id"), F.lit(shares)).cast("int").alias("share"), "id", "vector")
    found = searches.groupBy("curve", "block", "share").cogroup(candidates.groupBy("order", "part", "slice")).applyInPandas(_nearest(k + 1), "query long, id long, score double")
    merged = found.distinct().withColumn("place", F.row_number().over(Window.partitionBy("query").orderBy("score", "id"))).where(F.col("place") <= k + 1)

    answers = asked.join(first, "vector").select("query", F.col("id").alias("searched")).join(merged.withColumnRenamed("query", "searched"), "searched").where("id != query")
    rank = F.row_number().over(Window.partitionBy("query").orderBy("score", "id"))
    return answers.select("query", rank.alias("rank"), "id", "score").where(F.col("rank") <= k)
