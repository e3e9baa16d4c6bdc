"""Stream plumbing: shared folders, file sources, changelog sinks and latest-row reads.

Checkpoints and stream outputs live under the cluster's shared checkpoint
folder (``spark.checkpoint.dir``); a private folder is only created for a local
session that names none.  Aggregates that must stay open for
late rows run in update mode into an append-only changelog (one row per key
and micro-batch); the current table is the latest row per key.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from pulsegrid.sources.tables import SCHEMAS, prepare, table_path


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; a local session without one gets a private folder."""
    sc = spark.sparkContext
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = sc.getCheckpointDir()
    if not d:
        if not sc.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir must name a folder that the driver and all executors share")
        d = tempfile.mkdtemp(prefix="pulsegrid-")
    if not sc.getCheckpointDir():
        # DataFrame.checkpoint() writes under the context's folder; point it at the shared one.
        sc.setCheckpointDir(d)
    return d.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a stream job."""
    return f"{shared_dir(spark)}/streams/{name}-{uuid.uuid4().hex[:12]}"


def stream_table(spark: SparkSession, base: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read a table as a stream: a folder of files, or the single file ``{base}/{name}.parquet``."""
    prepare(spark)
    r = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    path = table_path(base, name)
    if os.path.isfile(path):
        return r.option("basePath", base).parquet(path[:-1] + "[" + path[-1] + "]")
    return r.parquet(path)


def changelog(writer: DataStreamWriter, path: str) -> DataStreamWriter:
    """Append every micro-batch's updated rows with its batch id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id).cast("long")).write.mode("append").parquet(path)

    return writer.foreachBatch(write)


def latest(log: DataFrame, keys: list[str]) -> DataFrame:
    """Current rows of a changelog: for each key, the row of the greatest batch."""
    cols = [c for c in log.columns if c not in keys and c not in ("_batch", "_day")]
    a = log.groupBy(*keys).agg(F.max_by(F.struct(*cols), "_batch").alias("_row"))
    return a.select(*keys, *[F.col("_row")[c].alias(c) for c in cols])


def run_to_end(writer: DataStreamWriter, checkpoint: str, timeout: float | None = None):
    """Process everything available now, then stop; progress is kept in ``checkpoint``."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination(timeout)
    if q.exception() is not None:
        raise q.exception()
    return q


def stream_report(name: str, start: Callable, result: Callable) -> Callable[[SparkSession, str], DataFrame]:
    """A report that runs a stream over the tables of one folder in a fresh work folder and returns its final result."""

    def run(spark: SparkSession, base: str) -> DataFrame:
        work = run_dir(spark, name)
        start(spark, base, work)
        return result(spark, work)

    run.__name__ = name + "_report"
    run.__doc__ = f"Run the {name.replace('_', ' ')} stream over the tables of ``base`` and return its final result."
    return run
