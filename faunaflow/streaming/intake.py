"""Continuous intake of staging rows with Structured Streaming.

Delivered staging files are read as a stream; each micro-batch is loaded by
``foreachBatch`` as one run of the batch load, in a run folder named after the
batch id.  Spark's checkpoint records which batches are complete.  If the
query stops inside a batch, the restart replays that batch id; the run folder
holds the steps already written, so nothing is created twice.  Later batches
continue every id after those of earlier batches and reuse survey parents by
natural key; sightings never join an event of an earlier batch.  A batch that adds rows
to a site or visit writes its whole complement again, which replaces the earlier one.

Rows may arrive holding ids of an earlier load.  So that no new id can meet one
of those in a later batch, new ids start after the largest id present in the
delivered files when the intake starts (read once, in batch), and after
everything earlier batches created.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faunaflow.operators.tables import max_ids
from faunaflow.plans.runs import Run
from faunaflow.plans.sightings import SightingDims, SightingTargets, import_sightings
from faunaflow.plans.surveys import import_surveys
from faunaflow.sources.schemas import SIGHTING_STAGING, SURVEY_STAGING


def _batch_dir(work_dir: str, batch_id: int) -> str:
    return f"{work_dir.rstrip('/')}/batches/{batch_id:010d}"


def _done_batches(spark: SparkSession, work_dir: str, final_step: str, before: int | None = None) -> list[Run]:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{work_dir.rstrip('/')}/batches")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    runs = []
    for status in sorted(fs.listStatus(path), key=lambda s: s.getPath().getName()):
        bid = int(status.getPath().getName())
        if before is not None and bid >= before:
            continue
        run = Run(spark, status.getPath().toString())
        if run.is_complete(final_step):
            runs.append(run)
    return runs


def _union(frames: list[DataFrame]) -> DataFrame | None:
    out = None
    for f in frames:
        out = f if out is None else out.unionByName(f)
    return out


def _finished(runs: list[Run], step: str) -> DataFrame | None:
    frames = [r.spark.read.parquet(p) for r in runs if (p := r.finished(step)) is not None]
    return _union(frames)


def survey_complements(spark: SparkSession, work_dir: str, level: str) -> DataFrame | None:
    """The complements of all sites or visits (``level`` 'site' or 'visit'), each from the last batch that wrote it."""
    frames = [
        spark.read.parquet(p).withColumn("_ff_batch", F.lit(i))
        for i, run in enumerate(_done_batches(spark, work_dir, "staging"))
        if (p := run.finished(f"{level}_complements")) is not None
    ]
    if not frames:
        return None
    columns = [c for c in frames[0].columns if c != "_ff_batch"]
    last = _union(frames).groupBy(f"id_base_{level}").agg(F.max_by(F.struct(*columns), "_ff_batch").alias("_ff_last"))
    return last.select("_ff_last.*")


def sighting_intake(
    spark: SparkSession,
    source: str,
    dims: SightingDims,
    work_dir: str,
    run_date: dt.date,
    files_per_batch: int = 1,
) -> DataFrame:
    """Load sighting files arriving in ``source`` batch by batch; returns the rows with their ids.

    Result: fid, loaded (stamped by its batch), id_releve, id_occurrence, id_counting.
    """
    delivered = max_ids(spark.read.schema(SIGHTING_STAGING).parquet(source), ["id_releve", "id_occurrence"])

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        earlier = _done_batches(spark, work_dir, "staging", before=batch_id)
        targets = SightingTargets(
            events=_finished(earlier, "events"),
            event_observers=None,
            occurrences=_finished(earlier, "occurrences"),
            countings=_finished(earlier, "countings"),
        )
        staged = _finished(earlier, "staging")
        floors = dict(delivered)
        if staged is not None:
            seen = max_ids(staged, ["id_releve", "id_occurrence"])
            floors = {k: max(v, seen[k]) for k, v in floors.items()}
        run = Run(spark, _batch_dir(work_dir, batch_id))
        batch = batch.withColumn("_ff_unstamped", F.col("date_import").isNull())
        load = import_sightings(spark, batch, dims, run, run_date, targets, floors)
        if load.idle or load.links is None:
            run.step("staging", lambda: load.staging)
        run.step("links", lambda: load.links if load.links is not None else batch.select(
            "fid", F.lit(None).cast("long").alias("id_counting")).limit(0))

    stream = spark.readStream.schema(SIGHTING_STAGING).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    query = (
        stream.writeStream.foreachBatch(load_batch)
        .option("checkpointLocation", f"{work_dir.rstrip('/')}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    done = _done_batches(spark, work_dir, "links")
    staged = _finished(done, "staging")
    links = _finished(done, "links")
    out = staged.join(links, "fid", "left")
    stamped = F.col("_ff_unstamped") & F.col("date_import").eqNullSafe(F.lit(run_date))
    return out.select(
        "fid",
        stamped.alias("loaded"),
        "id_releve",
        "id_occurrence",
        "id_counting",
    )


def survey_intake(
    spark: SparkSession,
    source: str,
    persons: DataFrame,
    context: DataFrame,
    work_dir: str,
    files_per_batch: int = 1,
) -> DataFrame:
    """Load transect survey files arriving in ``source`` batch by batch; returns the rows with their ids."""
    id_cols = ["id_sites_group", "id_base_site", "id_base_visit", "id_observation"]
    files = spark.read.schema(SURVEY_STAGING).parquet(source)
    delivered = max_ids(files, id_cols)
    # Parents already held by loaded rows anywhere in the delivered files are reused from the first batch on.
    held = files.filter(" OR ".join(f"{c} IS NOT NULL" for c in id_cols[:3]))

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        earlier = _done_batches(spark, work_dir, "staging", before=batch_id)
        known = _union([f for f in (held, _finished(earlier, "staging")) if f is not None])
        run = Run(spark, _batch_dir(work_dir, batch_id))
        import_surveys(spark, batch, persons, context, run, known=known, floors=delivered)

    stream = spark.readStream.schema(SURVEY_STAGING).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    query = (
        stream.writeStream.foreachBatch(load_batch)
        .option("checkpointLocation", f"{work_dir.rstrip('/')}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    staged = _finished(_done_batches(spark, work_dir, "staging"), "staging")
    return staged.select("fid", "id_sites_group", "id_base_site", "id_base_visit", "id_observation")
