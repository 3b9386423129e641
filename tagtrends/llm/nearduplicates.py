"""Near-duplicate documents by MinHash.

Documents are compared as sets of word shingles. 128 universal hash minima per set, cut into 32 bands
of 4, bring similar sets into common buckets: a pair at the limit of 0.8 misses all 32 bands with a
probability of 5e-8. Pairs from the buckets are confirmed on the full sets, and confirmed links
are joined into components by alternating large and small stars.

Copies with equal sets are folded into one node first. A bucket of few nodes gives its pairs. In a
larger one the nodes are dealt out in blocks, and each block meets a few nodes that represent the
bucket; that joins most of a large group of near copies at a cost in proportion to its size. Then only
buckets that still hold several groups are searched in full, but for the pairs within their largest
group, which are connected already. A task compares two blocks at most and returns only what connects
their nodes.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from tagtrends.llm.components import connected_components
from tagtrends.llm.hashing import LOWER, Runs, mix, word_hashes
from tagtrends.llm.tables import map_rows, saved

BANDS, ROWS = 32, 4
#: Buckets of up to so many nodes give pairs, larger ones blocks of so many.
FEW, BLOCK = 6, 256
#: So many nodes at most represent a bucket.
SPEAKERS = 8
#: Rows without an id are numbered from here on.
NO_ID = 1 << 62

_random = np.random.default_rng(20)
_FACTORS = _random.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32) | np.uint32(1)
_SHIFTS = _random.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32)
_BAND_FACTORS = _random.integers(1, 1 << 63, (BANDS, ROWS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(text: str | None, size: int = 4) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``size`` words, A-Z in lower case; fewer words make one run, none an empty set."""
    words = word_hashes((text or "").encode("utf-8", "replace").translate(LOWER))
    return np.unique(Runs(words).windows(min(size, len(words)))) if len(words) else words


def band_keys(values: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of the set's minima."""
    small = (values >> np.uint64(32)).astype(np.uint32)
    lowest = np.full(BANDS * ROWS, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(small), 4096):
        lowest = np.minimum(lowest, (small[start : start + 4096, None] * _FACTORS + _SHIFTS).min(axis=0))
    sums = (lowest.reshape(BANDS, ROWS).astype(np.uint64) * _BAND_FACTORS).sum(axis=1) + np.arange(BANDS, dtype=np.uint64)
    return mix(sums).astype(np.int64)


def _prints(size: int):
    def run(ids, texts):
        out = {"id": ids, "n": [], "print": [], "bands": []}
        for text in texts:
            values = shingles(text, size)
            out["n"].append(len(values))
            out["print"].append(values.sum(dtype=np.uint64).tobytes() + np.bitwise_xor.reduce(mix(values), initial=np.uint64(0)).tobytes())
            out["bands"].append(band_keys(values) if len(values) else None)
        return out

    return run


def _connect(similarity: int):
    """For two blocks of a bucket: each node with the smallest node that links within them lead to."""
    def run(block: pd.DataFrame) -> pd.DataFrame:
        block = block.drop_duplicates("id").sort_values("id")
        ids, sizes = block["id"].to_numpy(), block["shingles"].map(len).to_numpy()
        values, at = np.unique(np.concatenate(block["shingles"].to_list()), return_inverse=True)
        owner, common = np.repeat(np.arange(len(ids)), sizes), np.zeros((len(ids), len(ids)), np.float32)
        for start in range(0, len(values), 4096):
            part = (at >= start) & (at < start + 4096)
            holds = np.zeros((len(ids), min(4096, len(values) - start)), np.float32)
            holds[owner[part], at[part] - start] = 1
            common += holds @ holds.T
        linked = 100 * common >= similarity * (sizes[:, None] + sizes[None] - common)
        label, before = np.arange(len(ids)), None
        while before is None or (label != before).any():
            before, label = label, np.where(linked, label, len(ids)).min(axis=1)
        moved = label != np.arange(len(ids))
        return pd.DataFrame({"a": ids[moved], "b": ids[label[moved]]})

    return run


def near_duplicates(docs: DataFrame, size: int = 5, similarity: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Groups of documents joined by links: pairs whose sets of ``size``-word shingles have a Jaccard similarity of ``similarity`` percent or more.

    Returns ``id``, ``n`` (distinct shingles), ``component`` (the smallest id of the group, its own
    when it is alone) and ``first`` (whether the document gave the group its id) for every document. A null,
    empty or blank text has no shingles and links to nothing. Ids are integers below 2^62. Rows without an id are
    linked like all others; a group of such rows only gets a number from 2^62 on, made from a text.
    """
    made = F.lit(NO_ID) + F.pmod(F.xxhash64(text_column), F.lit(NO_ID))
    texts = docs.select(F.coalesce(F.col(id_column).cast("long"), made).alias("id"), F.col(text_column).alias("text"))
    prints = saved(map_rows(texts, _prints(size), "id long, n long, print binary, bands array<long>"), "minhash-prints")
    nodes = saved(prints.where("n > 0").groupBy("n", "print").agg(F.min("id").alias("node")), "minhash-nodes")
    keys = prints.join(nodes.select(F.col("node").alias("id")), "id", "left_semi").select("id", "n", F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    members = saved(keys.join(shared, "key"), "minhash-buckets")

    sets = texts.join(members.select("id").distinct(), "id", "left_semi")
    sets = saved(map_rows(sets, lambda ids, values: {"id": ids, "shingles": [shingles(v, size).astype(np.int64) for v in values]}, "id long, shingles array<long>"), "minhash-sets")
    crowded = members.where(F.col("members") > FEW)
    groups = connected_components(_pairs(members, sets, similarity).unionByName(_connected(_gatherings(crowded), sets, similarity)))
    more = saved(_connected(_open_blocks(crowded, groups), sets, similarity), "minhash-links")
    if not more.isEmpty():
        groups = connected_components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(more))
    found = prints.join(nodes, ["n", "print"], "left").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node", "id"))
    return found.select(F.when(F.col("id") < NO_ID, F.col("id")).alias("id"), "n", "component", (F.col("id") == F.col("component")).alias("first"))


def _pairs(members: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """Confirmed links from the buckets with few nodes."""
    buckets = members.where(F.col("members") <= FEW).groupBy("key").agg(F.array_sort(F.collect_list(F.struct("id", "n"))).alias("all"))
    pair = lambda x: lambda y: F.struct(x["id"].alias("a"), y["id"].alias("b"), x["n"].alias("n"), y["n"].alias("m"))
    partners = lambda x: F.transform(F.filter("all", lambda y: (y["id"] > x["id"]) & (F.least(x["n"], y["n"]) * 100 >= F.greatest(x["n"], y["n"]) * similarity)), pair(x))
    pairs = buckets.select(F.explode(F.flatten(F.transform("all", partners))).alias("pair")).select("pair.*").distinct()
    compared = pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("s")), "a").join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("t")), "b")
    common = F.size(F.array_intersect("s", "t"))
    return compared.where(common * 100 >= (F.col("n") + F.col("m") - common) * similarity).select("a", "b")


def _part(parts: Column) -> Column:
    return F.pmod(F.xxhash64("id"), parts).cast("int")


def _blocks(nodes: Column) -> Column:
    return F.ceil(nodes / BLOCK).cast("int")


def _connected(dealt: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """What connects the nodes that were dealt to the same (``key``, ``first``, ``second``)."""
    return dealt.join(sets, "id").groupBy("key", "first", "second").applyInPandas(_connect(similarity), "a long, b long")


def _gatherings(crowded: DataFrame) -> DataFrame:
    """Every node in a block of its largest bucket, and with each block those that represent the bucket."""
    largest = crowded.groupBy("id").agg(F.max(F.struct("members", "key")).alias("bucket")).select("id", "bucket.*")
    dealt = largest.select("id", "key", _part(_blocks(F.col("members"))).alias("first"))
    speakers = crowded.groupBy("key", _part(F.lit(SPEAKERS))).agg(F.min("id").alias("id")).select("id", "key")
    everywhere = speakers.join(dealt.select("key", "first").distinct(), "key").select("id", "key", "first")
    return dealt.unionByName(everywhere).withColumn("second", F.col("first"))


def _open_blocks(crowded: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs of blocks that bring together all nodes of a bucket but those of its largest group with one another."""
    placed = crowded.join(groups.withColumnRenamed("node", "id"), "id", "left").select("id", "key", F.coalesce("component", "id").alias("group"))
    sizes = placed.groupBy("key", "group").agg(F.count(F.lit(1)).alias("size"))
    buckets = sizes.groupBy("key").agg(F.max(F.struct("size", "group")).alias("main"), F.sum("size").alias("members")).where("main.size < members")
    buckets = buckets.select("key", F.col("main.group").alias("main"), _blocks(F.col("members") - F.col("main.size")).alias("others"), _blocks(F.col("main.size")).alias("mains"))
    inside = F.col("group") == F.col("main")
    own = F.when(inside, F.col("others") + _part(F.col("mains"))).otherwise(_part(F.col("others")))
    meets = F.sequence(F.lit(0), F.when(inside, F.col("others")).otherwise(F.col("others") + F.col("mains")) - 1)
    dealt = placed.join(buckets, "key").select("id", "key", own.alias("own"), F.explode(meets).alias("other"))
    return dealt.select("id", "key", F.least("own", "other").alias("first"), F.greatest("own", "other").alias("second"))
