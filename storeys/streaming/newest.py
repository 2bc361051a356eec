"""The newest calculation of every model version, kept up to date as calculations arrive.

Recalculations of old versions arrive late and out of order.  The stream keeps
one row of state for each version, so any order of arrival ends in the same
table as :func:`storeys.operators.catalog.latest_calc` over all calculations.
State is never dropped: a version may be calculated again after years, and a
row is some hundred bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storeys.sources.files import glob
from storeys.sources.snapshot import snapshot
from storeys.sources.tables import SCHEMAS

COLUMNS = "model_version_id string, calc_id string, created_at timestamp, calcs bigint"
CHANGES = f"{COLUMNS}, batch bigint"


def newest_so_far(calcs: DataFrame) -> DataFrame:
    """Each version's newest calculation (latest created_at, then smallest
    calc_id) and the number of its calculations, as one aggregation that a
    stream can carry on."""
    at = F.col("created_at")
    first = F.min(F.struct(at.isNull().alias("undated"), (-F.unix_micros(at)).alias("age"), "calc_id", at))
    return calcs.groupBy("model_version_id").agg(first.alias("newest"), F.count(F.lit(1)).alias("calcs")).select(
        "model_version_id", "newest.calc_id", "newest.created_at", "calcs")


def follow_newest_calcs(spark: SparkSession, arrivals: str, out: str, checkpoint_location: str,
                        files_per_batch: int = 1000, available_now: bool = True,
                        interval: str = "1 minute") -> StreamingQuery:
    """Start the stream over ``arrivals``, a folder that files of calculations are added to.

    Each batch writes the versions whose row changed to ``<out>/batch=<id>``,
    once even if the batch is repeated after a failure.  :func:`newest_calcs`
    reads the table they add up to.  With ``available_now`` the query takes what
    has arrived and stops; otherwise it looks for new files every ``interval``.
    """
    stream = spark.readStream.schema(SCHEMAS["calcs"]).option("maxFilesPerTrigger", files_per_batch).parquet(arrivals)

    def write(changed: DataFrame, batch: int) -> None:
        rows = changed.withColumn("batch", F.lit(batch).cast("bigint"))
        snapshot(spark, f"{out.rstrip('/')}/batch={batch:010d}", lambda: rows, CHANGES)

    writer = (newest_so_far(stream).writeStream.outputMode("update").foreachBatch(write)
              .option("checkpointLocation", checkpoint_location))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def newest_calcs(spark: SparkSession, out: str) -> DataFrame:
    """The newest calculation of each version, from all batches written to ``out``."""
    written = [marker.rsplit("/", 1)[0] for marker in glob(spark, f"{out.rstrip('/')}/batch=*/v-*/_SUCCESS")]
    if not written:
        return spark.createDataFrame([], COLUMNS)
    changes = spark.read.schema(CHANGES).parquet(*written)
    row = F.struct("calc_id", "created_at", "calcs")
    return changes.groupBy("model_version_id").agg(F.max_by(row, "batch").alias("last")).select(
        "model_version_id", "last.*")
