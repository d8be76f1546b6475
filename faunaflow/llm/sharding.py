"""Deal a corpus into shards of equal bytes by a histogram sort, in DataFrame operations only.

Rows are ordered by a hash of their text, or of other columns, then by doc_id, which scatters sources over all shards
and keeps rows of equal hash together. The cuts between shards are found before any text moves: each round counts the exact bytes below a
set of candidate keys over all partitions, and places the next candidates where a cut must lie. One exchange then
sends every row to its place.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faunaflow.llm.storage import Workspace

#: Bytes of text that one task of the exchange sorts; a larger shard is written by several tasks.
TASK_BYTES = 128_000_000
#: Tasks of one shard differ by this share of their size at most.
TASK_SLACK = 0.05
#: Candidate keys counted in one round, shared by the cuts that are still open.
PROBES = 2_000
_LEAST = -(2**63)


@dataclass
class Cut:
    """The first row right of a cut has at least this key; ``below`` and ``inside`` are bytes before the key and of it."""

    key: int
    below: int
    inside: int = 0


def shard(docs: DataFrame, shards: int = 16, tolerance: float = 0.001, scatter_by: Sequence[str] = ("text",)) -> DataFrame:
    """All rows and columns of ``docs`` (doc_id long, text), with ``shard`` (from 0) and ``slot`` (gapless from 0 in each).

    A row weighs the UTF-8 bytes of its text plus one; null texts weigh one. Shards differ by the given share of
    their size at most, or by one row where rows are larger than that. Rows equal in ``scatter_by`` share a shard
    unless a cut within tolerance has to divide them: equal texts by default; with a copy number added, copies are
    scattered. Rows equal in these columns and doc_id can't be told apart and stay together. Columns named shard or
    slot are replaced. An empty table gives no rows.
    """
    work = Workspace(docs.sparkSession, "shards")
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select(F.struct(*docs.columns).alias("row"), F.xxhash64(*(text if c == "text" else F.col(c) for c in scatter_by)).alias("hash"), F.coalesce("doc_id", F.lit(_LEAST)).alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"))
    sizes = work.saved(keyed.select("hash", "id", "size"), "sizes")
    total = sizes.agg(F.sum("size")).first()[0] or 0
    tasks = max(1, math.ceil(total / shards / TASK_BYTES))
    ranges = shards * tasks
    cuts = _cuts(sizes, [total * i // ranges for i in range(1, ranges)], _slack(total, shards, tasks, tolerance)) if total else []

    placed = keyed.drop("size").withColumn("range", _number_of_cuts_up_to(cuts, F.col("hash"), F.col("id")))
    sorted_ = placed.repartitionById(ranges, F.col("range")).sortWithinPartitions("hash", "id")
    place_in_task = F.monotonically_increasing_id().bitwiseAND(F.lit(2**33 - 1))
    written = work.saved(sorted_.select("row", "range", place_in_task.alias("place")), "sorted")
    rows = dict(written.groupBy("range").count().collect())
    before, starts = 0, []
    for i in range(ranges):
        before = 0 if i % tasks == 0 else before
        starts.append(before)
        before += rows.get(i, 0)
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c.lower() not in ("shard", "slot")]
    return written.select(*kept, F.floor(F.col("range") / tasks).cast("int").alias("shard"), (F.get(_longs(starts), F.col("range")) + F.col("place")).alias("slot"))


def _slack(total: int, shards: int, tasks: int, tolerance: float) -> int:
    """Bytes that a cut may be off: a share of the shard, but also little beside what one task writes."""
    return int(total / shards * min(tolerance, TASK_SLACK / tasks))


def _cuts(sizes: DataFrame, targets: list[int], slack: int) -> list[tuple[int, int]]:
    """For each target the (hash, id) of the first row right of the cut that leaves about so many bytes left of it."""
    out: list[tuple[int, int]] = [(_LEAST, _LEAST)] * len(targets)
    inside: dict[int, list[tuple[int, Cut]]] = {}
    for i, cut in enumerate(_search(sizes, "hash", targets, slack)):
        out[i] = (cut.key, _LEAST)
        if cut.inside:
            inside.setdefault(cut.key, []).append((i, cut))
    for key, found in inside.items():
        # Copies of one text on both sides of a cut: the doc_id decides.
        group = sizes.filter(F.col("hash") == key)
        for (i, outer), cut in zip(found, _search(group, "id", [targets[i] - cut.below for i, cut in found], slack)):
            right = cut.inside and 2 * (targets[i] - outer.below - cut.below) > cut.inside
            out[i] = (key, cut.key + 1 if right else cut.key)
    return out


def _search(sizes: DataFrame, column: str, targets: list[int], slack: int) -> list[Cut]:
    """Cuts whose exact bytes are within ``slack`` of each target, or the single key that a target falls into."""
    found: dict[int, Cut] = {}
    spans = dict.fromkeys(range(len(targets)), (_LEAST, 2**63 - 1))
    while spans:
        each = max(1, PROBES // len(spans))
        # The ends of each span are probes too, so that a bin never holds keys from outside its span.
        inner = {lo + (hi - lo) * k // (each + 1) + 1 for lo, hi in set(spans.values()) for k in range(1, each + 1) if lo < hi}
        probes = sorted(inner | {end for lo, hi in spans.values() for end in (lo, hi, min(hi + 1, 2**63 - 1))})
        counted = sizes.groupBy(_count_up_to(_longs(probes), len(probes), lambda probe: probe <= F.col(column)).alias("bin"))
        bins = sorted(counted.agg(F.sum("size"), F.min(column), F.max(column)).collect())
        below = 0
        open_ = sorted(spans, key=lambda i: targets[i])
        for _, size, first, last in bins:
            while open_ and targets[open_[0]] < below + size:
                i = open_.pop(0)
                if targets[i] - below <= slack:
                    found[i] = Cut(first, below)
                elif below + size - targets[i] <= slack and last < 2**63 - 1:
                    found[i] = Cut(last + 1, below + size)
                elif first == last:
                    found[i] = Cut(first, below, size)
                else:
                    spans[i] = (first, last)
                    continue
                del spans[i]
            below += size
        for i in open_:
            found[i] = Cut(2**63 - 1, below)
            del spans[i]
    return [found[i] for i in range(len(targets))]


def _longs(values: list[int]) -> Column:
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>") if values else F.array().cast("array<bigint>")


def _count_up_to(values: Column, n: int, reached) -> Column:
    """How many of n ascending values satisfy ``reached``, by binary search."""
    steps = F.array(*(F.lit(1 << k) for k in reversed(range(max(1, n.bit_length())))))
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when((at + step <= n) & reached(F.get(values, at + step - 1)), at + step).otherwise(at))


def _number_of_cuts_up_to(cuts: list[tuple[int, int]], key: Column, id_: Column) -> Column:
    if not cuts:
        return F.lit(0)
    pairs = F.arrays_zip(_longs([a for a, _ in cuts]).alias("a"), _longs([b for _, b in cuts]).alias("b"))
    return _count_up_to(pairs, len(cuts), lambda cut: (cut["a"] < key) | ((cut["a"] == key) & (cut["b"] <= id_)))
