"""Table-level building blocks: id allocation, appends and updates on DataFrames.

Staging and target tables are immutable DataFrames here; an update returns a
new DataFrame and a job writes it as a new version.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faunaflow.session import new_run_dir, shuffle_partitions, work_root

_POS_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage."""
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder of the shared work folder and read back; unlike after a checkpoint, Spark knows how small it is."""
    path = new_run_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def max_id(df: DataFrame, col: str) -> int:
    """Largest value of ``col`` (0 for an empty table or all NULLs)."""
    return max_ids(df, [col])[col]


def max_ids(df: DataFrame, cols: Sequence[str]) -> dict[str, int]:
    """Largest value of each column in one scan (0 for an empty table or all NULLs)."""
    row = df.agg(*[F.max(c).alias(c) for c in cols]).first()
    return {c: int(row[c]) if row[c] is not None else 0 for c in cols}


def assign_ids(
    df: DataFrame,
    order_by: Sequence[Column | str],
    id_col: str,
    start: int = 1,
    num_partitions: int | None = None,
) -> DataFrame:
    """Number the rows of ``df`` consecutively from ``start`` in the order ``order_by``.

    ``order_by`` must be a total order (end it with a unique column); names sort
    ascending with NULLs last, as in the loading database, and Column arguments
    carry their own direction.

    Rows are range-partitioned on the order, so even a key that holds a large
    share of the rows is split over many tasks, and each task numbers its sorted
    rows locally.  The partitioned rows are checkpointed with their partition and
    position: range bounds come from sampling, which may differ between two
    evaluations, so the per-partition counts (one row per partition) and the
    final numbering must read the same materialised copy.
    """
    order = [F.asc_nulls_last(c) if isinstance(c, str) else c for c in order_by]
    n = num_partitions or shuffle_partitions(df.sparkSession)
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_ff_mid", F.monotonically_increasing_id())
    )
    ranged = ranged.withColumns(
        {
            "_ff_part": F.shiftrightunsigned("_ff_mid", _POS_BITS),
            "_ff_pos": F.col("_ff_mid").bitwiseAND(F.lit((1 << _POS_BITS) - 1)),
        }
    ).drop("_ff_mid")
    ranged = checkpoint(ranged)
    counts = ranged.groupBy("_ff_part").agg(F.count(F.lit(1)).alias("_ff_n"))
    offsets = counts.select(
        "_ff_part",
        (F.sum("_ff_n").over(Window.orderBy("_ff_part")) - F.col("_ff_n")).alias("_ff_off"),
    )
    out = ranged.join(F.broadcast(offsets), "_ff_part").withColumn(
        id_col, (F.lit(start) + F.col("_ff_off") + F.col("_ff_pos")).cast("long")
    )
    return out.drop("_ff_part", "_ff_pos", "_ff_off")


def join_on_values(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """An equi-join in which a NULL key equals a NULL key; ``left`` keeps its key columns."""
    renamed = {k: f"_ff_r_{k}" for k in keys}
    same = F.lit(True)
    for k, r in renamed.items():
        same = same & F.col(k).eqNullSafe(F.col(r))
    return left.join(right.withColumnsRenamed(renamed), same, how).drop(*renamed.values())


def append_if_absent(target: DataFrame, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``rows`` whose key is not already in ``target`` (``ON CONFLICT DO NOTHING``).

    Returns only the rows to append, each key once.
    """
    fresh = rows.dropDuplicates(list(keys))
    return fresh.join(target.select(*keys).distinct(), list(keys), "left_anti")


def update_where(df: DataFrame, cond: Column, sets: Mapping[str, Column]) -> DataFrame:
    """``UPDATE ... SET ... WHERE cond``: right-hand sides see the old values; a NULL cond changes nothing."""
    hit = F.coalesce(cond, F.lit(False))
    return df.withColumns({c: F.when(hit, v).otherwise(F.col(c)) for c, v in sets.items()})


def update_from(
    df: DataFrame,
    source: DataFrame,
    on: Sequence[str],
    values: Sequence[str],
    pick: Sequence[str],
    where: Column | None = None,
) -> DataFrame:
    """``UPDATE ... SET ... FROM source``: rows of ``df`` take ``values`` from the source row with equal ``on`` columns.

    Of several source rows for a key the lowest by ``pick`` is taken, so no row is multiplied and the
    result doesn't depend on partitioning; the choice is made partially before the shuffle.  NULL keys
    equal NULL keys.  Rows without a match, and rows where ``where`` isn't true, keep their values; a
    column that ``df`` lacks is added, NULL without a match.
    """
    chosen = source.groupBy(*on).agg(F.min_by(F.struct(*values), F.struct(*pick)).alias("_ff_new"))
    hit = F.col("_ff_new").isNotNull() & F.coalesce(F.lit(True) if where is None else where, F.lit(False))
    old = {c: F.col(c) if c in df.columns else F.lit(None) for c in values}
    updated = join_on_values(df, chosen, on, "left")
    return updated.withColumns({c: F.when(hit, F.col("_ff_new")[c]).otherwise(old[c]) for c in values}).drop("_ff_new")
