"""Exact similarity join of sets of hashed tokens, by rare-first prefix filtering.

Sets are linked when their Jaccard similarity reaches ``least_pct`` per cent.
The join has three steps:

1. **Probe.**  Each set offers the ``probe_pct`` per cent of its tokens with
   the smallest hashes.  Two similar sets share a known number of these, so a
   set with too few shared ones has no partner and goes no further.
2. **Prefix.**  What is left is ordered by rarity, and only the rarest tokens
   up to the exact bound stay.  Sets that meet in such a token, directly or
   through others, form a family; similar sets are always in one family.
3. **Verify.**  Families are compared in groups of bounded size.  A task
   applies length, positional and suffix filters and computes the true
   overlap of what remains, once per pair.

No step emits the pairs of a hot token: the first two count and rank, the
third returns at most one row per set and block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelsense.llm.components import connected_components
from reelsense.llm.common import join_few

BLOCK_TOKENS = 750_000
_RANGES = 16

PROBE_SCHEMA = "set_id long, size int, probe array<long>"
SET_SCHEMA = "set_id long, size int, tokens binary"


def probe_count(size: np.ndarray | int, probe_pct: int) -> np.ndarray | int:
    """How many of a set's tokens take part in the probe."""
    return (size * probe_pct + 99) // 100


def families(probes: DataFrame, least_pct: int, probe_pct: int) -> DataFrame:
    """``(set_id, size, family)``: every set that may have a partner, with the group to look in.

    ``probes`` has :data:`PROBE_SCHEMA`; a set may occur in it more than once.
    For sets of a and b tokens the overlap is at least ``t(a+b)/(1+t)``, so of
    the probed tokens at least ``(probe + t - 1) * size`` are shared.
    """
    tokens = probes.select("set_id", "size", F.explode("probe").alias("token")).repartition("token")
    # The same columns as the join below needs, so that both read one shuffle and the sets are formed once.
    uses = (
        tokens.groupBy("token")
        .agg(*[f(c).alias(n) for f, c, n in ((F.min, "set_id", "low"), (F.max, "set_id", "high"), (F.max, "size", "size"))], F.count(F.lit(1)).alias("uses"))
        .where("low < high AND size > 0")
        .select("token", "uses")
    )
    shared = tokens.join(uses, "token").dropDuplicates(["token", "set_id"])
    of_set = Window.partitionBy("set_id")
    needed = F.expr(f"(size * {probe_pct + least_pct - 100} + 99) div 100")
    prefix = (
        shared.select("token", "set_id", "size", "uses")
        .withColumn("shared", F.count(F.lit(1)).over(of_set))
        .where(F.col("shared") >= needed)
        .withColumn("place", F.row_number().over(of_set.orderBy("uses", "token")))
        .where(F.col("place") <= F.col("shared") - needed + 1)
        .select("token", "set_id", "size")
        .checkpoint(eager=True)
    )
    hubs = prefix.groupBy("token").agg(F.min("set_id").alias("hub"), F.max("set_id").alias("other")).where("hub < other")
    links = prefix.join(hubs, "token").select(F.col("set_id").alias("a"), F.col("hub").alias("b"))
    found = connected_components(links).select(F.col("node").alias("set_id"), F.col("root").alias("family"))
    return found.join(prefix.select("set_id", "size").distinct(), "set_id")


def compare_families(
    sets: DataFrame,
    members: DataFrame,
    least_pct: int,
    compare: Callable[[list[np.ndarray], np.ndarray, np.ndarray, int], np.ndarray],
    order: tuple[str, ...] = (),
) -> DataFrame:
    """Links ``(a, b)`` that ``compare`` finds among the sets of each family.

    ``compare`` gets the sets' tokens, their blocks, their places by the columns
    ``order`` of ``members`` (ties by id), and the threshold; it returns pairs
    of positions.

    A family of more than :data:`BLOCK_TOKENS` tokens is cut into blocks by a
    hash of the set, and each pair of blocks is compared on its own.  Smaller
    families, most of two or three sets, are compared many at a time, as a call
    costs more than they do.  ``sets`` has :data:`SET_SCHEMA` with the tokens as
    64-bit integers.
    """
    members = members.checkpoint(eager=True)
    batches = (members.agg(F.sum("size")).first()[0] or 0) * 4 // BLOCK_TOKENS + 1
    group = F.when(F.col("blocks") > 1, F.col("family")).otherwise(F.pmod(F.xxhash64("family"), F.lit(batches)))
    blocks = members.groupBy("family").agg(F.ceil(F.sum("size") / BLOCK_TOKENS).cast("int").alias("blocks"))
    members = members.join(blocks, "family").select("set_id", group.alias("family"), "blocks", *order)
    mine = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    dealt = (
        join_few(sets, members, ["set_id"])
        .withColumn("mine", mine)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            "family", F.least("mine", "other").alias("left"), F.greatest("mine", "other").alias("right"),
            "mine", "set_id", "tokens", *order,
        )
    )

    def links(table: pa.Table) -> pa.Table:
        ids, at = np.unique(table["set_id"].to_numpy(), return_index=True)
        tokens = [np.frombuffer(table["tokens"][int(i)].as_py(), dtype=np.uint64) for i in at]
        place = np.empty(len(ids), dtype=np.int64)
        place[np.lexsort([ids, *[table[c].to_numpy()[at] for c in reversed(order)]])] = np.arange(len(ids))
        pairs = ids[compare(tokens, table["mine"].to_numpy()[at], place, least_pct)]
        return pa.table({"a": pa.array(pairs[:, 0], pa.int64()), "b": pa.array(pairs[:, 1], pa.int64())})

    return dealt.groupBy("family", "left", "right").applyInArrow(links, "a long, b long")


def similar_pairs(
    tokens: list[np.ndarray], block: np.ndarray, least_pct: int, settled: Callable[[int, np.ndarray], np.ndarray]
) -> Iterator[tuple[int, np.ndarray]]:
    """For each set, the earlier sets similar to it, after the filters; each pair is verified once.

    ``settled`` names candidates that need no check any more.  With sets of two
    blocks, only pairs across them are compared.
    """
    sizes = np.array([len(x) for x in tokens])
    across = len(np.unique(block)) > 1
    values, ranks, uses = np.unique(np.concatenate(tokens), return_inverse=True, return_counts=True)
    by_rarity = np.empty(len(values), dtype=np.int64)
    by_rarity[np.lexsort((values, uses))] = np.arange(len(values))
    ranks = by_rarity[ranks]
    uses = np.sort(uses)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    owner = np.repeat(np.arange(len(tokens)), sizes)
    ranks = ranks[np.lexsort((ranks, owner))]
    pieces = np.minimum(ranks * _RANGES // max(1, len(values)), _RANGES - 1)
    spread = np.bincount(owner * _RANGES + pieces, minlength=len(tokens) * _RANGES).reshape(-1, _RANGES)
    marked = np.zeros(len(values) + 1, dtype=bool)
    order = np.argsort(sizes, kind="stable")
    turn = np.empty(len(order), dtype=np.int64)
    turn[order] = np.arange(len(order))
    place = np.arange(len(ranks)) - starts[owner]
    entry = np.flatnonzero((place < sizes[owner] - (sizes[owner] * least_pct + 99) // 100 + 1) & (uses[ranks] > 1))
    entry = entry[np.lexsort((turn[owner[entry]], ranks[entry]))]
    user, place = owner[entry], place[entry]
    token_start = np.searchsorted(ranks[entry], ranks[entry])
    by_user = np.lexsort((place, user))
    bounds = np.searchsorted(user[by_user], np.arange(len(tokens) + 1))
    for i in order:
        mine = by_user[bounds[i] : bounds[i + 1]]
        mine = mine[token_start[mine] < mine]
        if not len(mine):
            continue
        met = np.concatenate([np.arange(token_start[k], k) for k in mine])
        other, at = np.unique(user[met], return_index=True)
        here = np.repeat(place[mine], mine - token_start[mine])[at]
        room = np.minimum(sizes[other] - place[met[at]], sizes[i] - here)
        total = sizes[other] + sizes[i]
        least = -(-total * least_pct // (100 + least_pct))
        keep = (sizes[other] * 100 >= sizes[i] * least_pct) & (room >= least)
        if across:
            keep &= block[other] != block[i]
        keep[keep] = np.abs(spread[other[keep]] - spread[i]).sum(axis=1) <= (total - 2 * least)[keep]
        other, least = other[keep], least[keep]
        open_ = ~settled(int(i), other)
        other, least = other[open_], least[open_]
        if not len(other):
            continue
        own = ranks[starts[i] : starts[i + 1]]
        marked[own] = True
        spans = [ranks[starts[j] : starts[j + 1]] for j in other]
        cuts = np.concatenate([[0], np.cumsum(sizes[other])[:-1]])
        overlap = np.add.reduceat(marked[np.concatenate(spans)].astype(np.int64), cuts)
        marked[own] = False
        yield int(i), other[overlap >= least]


def spanning_links(tokens: list[np.ndarray], block: np.ndarray, place: np.ndarray, least_pct: int) -> np.ndarray:
    """Links that connect the same sets as all similar pairs do, one less than a component has sets."""
    root = np.arange(len(tokens))
    found: list[tuple[int, int]] = []
    for i, others in similar_pairs(tokens, block, least_pct, lambda i, js: root[js] == root[i]):
        for j in others.tolist():
            if root[i] != root[j]:
                found.append((i, j))
                root[root == root[j]] = root[i]
    return np.array(found, dtype=np.int64).reshape(-1, 2)


def earlier_matches(tokens: list[np.ndarray], block: np.ndarray, place: np.ndarray, least_pct: int) -> np.ndarray:
    """For each set that is similar to an earlier one by ``place``: the set and one such earlier set."""
    match = np.full(len(tokens), -1)

    def settled(i: int, others: np.ndarray) -> np.ndarray:
        return np.where(place[others] > place[i], match[others] >= 0, match[i] >= 0)

    for i, others in similar_pairs(tokens, block, least_pct, settled):
        later = others[place[others] > place[i]]
        match[later] = i
        earlier = others[place[others] < place[i]]
        if len(earlier):
            match[i] = earlier[0]
    repeated = np.flatnonzero(match >= 0)
    return np.stack([repeated, match[repeated]], axis=1)
