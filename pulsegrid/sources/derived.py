"""Tables that jobs derive and keep: event tables that only grow, and state tables in versions.

A rerun of a job changes neither.  A state table is a folder of whole versions;
readers take the newest one that was written to its end, so they never see a
half-written state, and a failed job leaves the last good one in place.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.sources.tables import path_exists


def stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None while it has no rows; a folder to which nothing but empty results were written has no schema."""
    if not path_exists(spark, path):
        return None
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return None
        raise


def append_new(rows: DataFrame, path: str, key: list[str], time: str = "ts") -> None:
    """Append the rows whose ``key`` is not stored yet to a table partitioned by the UTC day of ``time``.

    A row keeps its day, so only the days of the new rows are read.  Rows without a time have a folder of their own.
    """
    spark = rows.sparkSession
    rows = rows.withColumn("day", F.to_date(time))
    if (old := stored(spark, path)) is not None:
        first, last = rows.agg(F.min("day"), F.max("day")).first()
        rows = rows.join(old.where(F.col("day").isNull() | F.col("day").between(F.lit(first), F.lit(last))).select(*key), key, "left_anti")
    rows.write.mode("append").partitionBy("day").parquet(path)


def retained(spark: SparkSession, path: str, keep_from: dt.datetime, time: str = "ts") -> DataFrame:
    """Rows of an event table from ``keep_from`` on, and those without a time.

    Earlier days aren't opened, and only the boundary day is filtered row by row, so rows expire without being copied.
    """
    rows, first = spark.read.parquet(path), F.lit(keep_from.date())
    kept = F.col("day").isNull() | (F.col("day") > first) | ((F.col("day") == first) & (F.col(time) >= F.lit(keep_from).cast("timestamp")))
    return rows.where(kept)


def expired_days(spark: SparkSession, path: str, keep_from: dt.datetime) -> DataFrame:
    """Whole days of an event table before ``keep_from``, with their folder; whoever owns the storage may remove those."""
    days = spark.read.parquet(path).where(F.col("day") < F.lit(keep_from.date())).select("day").distinct()
    return days.select("day", F.concat(F.lit(f"{path}/day="), F.col("day").cast("string")).alias("folder"))


def _versions(spark: SparkSession, path: str) -> list[int]:
    """Numbers of all versions under ``path``, ascending, whether finished or not."""
    if not path_exists(spark, path):
        return []
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    listed = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)
    names = [f.getPath().getName() for f in listed]
    return sorted(int(n[2:]) for n in names if n.startswith("v-"))


def current(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest finished state under ``path``, or None before the first one."""
    for n in reversed(_versions(spark, path)):
        if path_exists(spark, f"{path}/v-{n}/_SUCCESS"):
            return spark.read.parquet(f"{path}/v-{n}")
    return None


def publish(state: DataFrame, path: str) -> None:
    """Write ``state`` as the next version; it may be derived from the current one."""
    state.write.parquet(f"{path}/v-{max(_versions(state.sparkSession, path), default=0) + 1}")


def upsert(changes: DataFrame, path: str, key: list[str]) -> None:
    """Publish the current state with the rows of ``changes`` in place of those with the same ``key``."""
    old = current(changes.sparkSession, path)
    publish(changes if old is None else old.join(changes.select(*key), key, "left_anti").unionByName(changes), path)
