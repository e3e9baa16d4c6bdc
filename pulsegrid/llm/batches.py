"""Arrow helpers shared by the operators that run in Python workers."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

from pulsegrid.sources.tables import prepare, table_path

#: Row keys that may be sent to every executor: 8-byte ids, so at most about 16 MB.
BROADCAST_ROWS = 1_000_000


def load(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The table ``{base}/{name}.parquet``."""
    return prepare(spark).read.parquet(table_path(base, name))


def fresh(df: DataFrame, name: str) -> str:
    """``name``, with underscores appended until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def with_text_columns(
    df: DataFrame, text: str, fields: list[StructField], start: Callable[[], Callable[[list], list[list]]]
) -> DataFrame:
    """``df`` with columns computed from its text column, one Arrow batch at a time.

    ``start()`` is called once per task and returns a function from the batch's
    texts (UTF-8 bytes or None) to one list of values per field.  All other
    columns pass through untouched.
    """
    at = df.columns.index(text)
    kinds = [to_arrow_type(f.dataType) for f in fields]
    names = [*df.columns, *(f.name for f in fields)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for b in batches:
            values = compute(b.column(at).cast(pa.binary()).to_pylist())
            yield pa.RecordBatch.from_arrays([*b.columns, *map(pa.array, values, kinds)], names=names)

    return df.mapInArrow(run, StructType([*df.schema.fields, *fields]))


def without_ids(df: DataFrame, dropped: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose key is not in ``dropped`` (a stored table of keys); null keys stay.

    Up to ``BROADCAST_ROWS`` keys go to the rows, which then stay where they are;
    more keys are joined by a shuffle of both sides.
    """
    few = dropped.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    return df.join(F.broadcast(dropped) if few else dropped, key, "left_anti")


def crc_fold(key: Column, folds: int) -> Column:
    """Fold of a row: CRC-32 of its key's text, modulo ``folds``."""
    return F.crc32(key.cast("string")) % folds


def labelled_sample(
    docs: DataFrame, labels: DataFrame, key: str, text: str, label: str, per_label: int, max_bytes: int
) -> list[tuple[bytes, object]]:
    """At most ``per_label`` texts of each label and ``max_bytes`` in all, as (text, label) on the driver.

    ``labels`` has ``key`` and ``label``; only keys are ranked, and only the chosen
    texts leave their files.  Rows are taken in the order of a hash of their key, so a
    sample is stable and does not depend on how the table is stored.  Rows without
    text or label are not taken.  Labels are few: their counts go to every task.
    """
    known = labels.where(F.col(label).isNotNull() & F.col(key).isNotNull()).select(
        F.col(key).alias("key"), F.col(label).alias("label"), F.xxhash64(key).alias("h")
    )
    # Hashes under this share hold about four times the rows that are wanted, however many there are.
    share = known.groupBy("label").agg((F.lit(4.0 * per_label) / F.count(F.lit(1))).alias("share"))
    ranked = (
        known.join(F.broadcast(share), "label")
        .where(F.pmod("h", F.lit(1 << 30)) < F.col("share") * (1 << 30))
        .withColumn("at", F.row_number().over(Window.partitionBy("label").orderBy("h", "key")))
        .where(F.col("at") <= per_label)
        .select("key", "label", "at")
    )
    chosen = sorted(map(tuple, ranked.collect()), key=lambda r: (r[2], str(r[1])))
    texts = docs.where(F.col(text).isNotNull()).select(F.col(key).alias("key"), F.col(text).alias("text"))

    def of(keys: list) -> DataFrame:
        kind = StructType([StructField("key", docs.schema[key].dataType)])
        return texts.join(F.broadcast(docs.sparkSession.createDataFrame([(k,) for k in keys], kind)), "key", "left_semi")

    size = dict(map(tuple, of([k for k, *_ in chosen]).select("key", F.octet_length("text")).collect()))
    taken, total = {}, 0
    for k, value, _ in chosen:
        if k in size and total + size[k] <= max_bytes:
            taken[k] = value
            total += size[k]
    found = {k: t.encode() for k, t in of(list(taken)).collect()}
    return [(found[k], value) for k, value in taken.items() if k in found]
