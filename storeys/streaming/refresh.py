"""Incremental refresh of the premises parts as new calculations arrive.

A design tool records each new calculation as a row of the ``calcs`` table.
When that table is a folder of files, a Structured Streaming file source
picks up each new file.  For every micro-batch the scopes (building, design
stage) that the new calculations belong to are rebuilt: their current
calculations are chosen again over the whole catalog and their parts table
is written as one write-once snapshot per batch.  A batch replayed after a
failure finds its committed snapshot and writes nothing twice; the stream's
own progress lives in ``checkpoint_location``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from storeys.operators import catalog as C
from storeys.operators import premises as P
from storeys.plans.common import premise_calcs, tables
from storeys.sources.snapshot import snapshot
from storeys.sources.tables import SCHEMAS


def touched_scopes(new_calcs: DataFrame, t) -> DataFrame:
    """(construction_object_id, stage) of the scopes new calculations belong to."""
    versions = t.model_versions.select("model_version_id", "model_id")
    scopes = C.stage_scopes(t.model_stages, t.stages)
    return (
        new_calcs.select("model_version_id").distinct()
        .join(versions, "model_version_id")
        .join(t.models.select("model_id", "model_stage_id"), "model_id")
        .join(scopes, "model_stage_id")
        .select("construction_object_id", "stage")
        .distinct()
    )


def refreshed_parts(spark: SparkSession, path: str, new_calcs: DataFrame) -> DataFrame:
    """The parts table of the scopes touched by ``new_calcs``."""
    t = tables(spark, path)
    calcs = premise_calcs(t).join(touched_scopes(new_calcs, t), ["construction_object_id", "stage"], "left_semi")
    return P.premise_parts(t.param_values, t.params, calcs, t.version_count)


def refresh_parts(spark: SparkSession, path: str, out: str, checkpoint_location: str,
                  available_now: bool = True, interval: str = "1 minute") -> StreamingQuery:
    """Start the refresh stream over ``<path>/calcs.parquet`` (a folder of files).

    Each batch writes ``<out>/batch=<id>``.  With ``available_now`` the query
    processes what has arrived and stops; otherwise it polls every
    ``interval``.
    """
    arrivals = f"{path.rstrip('/')}/calcs.parquet"
    stream = spark.readStream.schema(SCHEMAS["calcs"]).parquet(arrivals)

    def process(batch: DataFrame, batch_id: int) -> None:
        """Rebuild the touched scopes of one micro-batch into its own snapshot."""
        parts = refreshed_parts(spark, path, batch)
        snapshot(spark, f"{out.rstrip('/')}/batch={batch_id:010d}", lambda: parts, parts.schema)

    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_location)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()
