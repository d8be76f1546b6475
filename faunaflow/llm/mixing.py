"""Mix the sources of a corpus to target weights by Poisson replication.

The target share of a source, against what it holds, gives the mean number of times that its documents should
appear. Each document draws its number of copies from the Poisson distribution of that mean, by inverting it at a
hash of its doc_id: any run, on any cluster, draws the same. Copies are then shuffled over the whole corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faunaflow.llm.storage import Workspace


def tempered_weights(docs: DataFrame, exponent: float = 0.7) -> DataFrame:
    """``source`` and ``weight``: the bytes of each source to a power; below 1 it lifts small sources."""
    return docs.groupBy("source").agg(F.pow(F.sum(_size()), F.lit(exponent)).alias("weight"))


def mix_sources(docs: DataFrame, weights: DataFrame, epochs: float = 1.0, seed: int = 17) -> DataFrame:
    """Copies of the rows of ``docs`` (doc_id, text, source) in random order, with their number ``copy`` (from 1).

    ``weights`` has one row per source; shares are of bytes, and the result holds about ``epochs`` times the bytes
    of ``docs``. A null source is a source of its own; sources without a positive weight are left out, as their
    target is nothing. Rows with equal doc_id draw the same number of copies. A column named copy is replaced.
    """
    work = Workspace(docs.sparkSession, "mixing")
    held = docs.groupBy("source").agg(F.sum(_size()).cast("double").alias("held"))
    wanted = work.saved(held.join(weights.filter("weight > 0").select(F.col("source").alias("s"), "weight"), F.col("source").eqNullSafe(F.col("s"))).drop("s"), "sources")
    total, weight = held.agg(F.sum("held")).first()[0], wanted.agg(F.sum("weight")).first()[0]
    mean = F.col("weight") / F.lit(weight) * F.lit(total) * F.lit(epochs) / F.col("held")
    # Written first, so that Spark joins by its size, which is one row per source.
    rates = work.saved(wanted.select(F.col("source").alias("rate_source"), poisson_steps(mean).alias("steps")), "rates")

    row = docs.select(F.struct(*docs.columns).alias("row"), F.col("source").alias("row_source"), F.col("doc_id").alias("row_id"))
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "row_id"), 11) + 0.5) / F.lit(float(2**53))
    drawn = row.join(rates, F.col("row_source").eqNullSafe(F.col("rate_source"))).withColumn("copies", F.size(F.filter("steps", lambda step: step < draw)))
    copies = drawn.filter("copies > 0").select("row", "row_id", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
    shuffled = copies.repartition(F.xxhash64(F.lit(seed + 1), "row_id", "copy")).sortWithinPartitions(F.xxhash64(F.lit(seed + 2), "row_id", "copy"))
    return shuffled.select(*(F.col("row")[c].alias(c) for c in docs.columns if c.lower() != "copy"), "copy")


def poisson_steps(mean: Column) -> Column:
    """The cumulative probabilities of 0, 1, 2, ... events, as far as they can be told from 1."""
    last = F.ceil(mean + 10 * F.sqrt(mean) + 20).cast("int")
    start = F.struct((-mean).alias("log"), F.array(F.exp(-mean)).alias("steps"))

    def add(found: Column, k: Column) -> Column:
        log = found["log"] + F.log(mean) - F.log(k.cast("double"))
        return F.struct(log.alias("log"), F.concat(found["steps"], F.array(F.element_at(found["steps"], -1) + F.exp(log))).alias("steps"))

    return F.aggregate(F.sequence(F.lit(1), last), start, add)["steps"]


def _size() -> Column:
    return F.octet_length(F.coalesce("text", F.lit(""))) + 1
