"""Table writes of the lakehouse layers on partitioned Parquet.

* ``overwrite_table``     replace a whole table (dimensions, full mart rebuilds)
* ``append_table``        add rows (raw landing)
* ``replace_written_partitions``  replace whatever partitions the new rows fall into
* ``replace_run``         store one run's metrics, replacing an earlier try
* ``replace_partitions``  replace a date range of a date-partitioned table,
                          clearing dates that recompute to no rows
* ``stage``               cut lineage before a job overwrites a table it reads

Intermediate results are staged with ``DataFrame.checkpoint()`` into the
shared folder the cluster names in ``spark.checkpoint.dir``, so a lost
executor costs a recomputation of one stage, never of the whole lineage.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.functions import date_lit


def workspace_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that need a place for their own tables use a fresh folder under it;
    nothing is ever written to a machine-local temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` use the folder named by ``spark.checkpoint.dir``."""
    root = workspace_root(spark)
    try:
        sc = spark.sparkContext
    except Exception:
        return root  # remote sessions take the folder from spark.checkpoint.dir
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def new_lake(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named lake folder under the shared workspace."""
    return f"{workspace_root(spark)}/reelhouse-lake/{purpose}-{uuid.uuid4().hex[:12]}"


def stage(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and cut its lineage."""
    ensure_checkpoint_dir(spark)
    return df.checkpoint(eager=True)


def table_path(lake: str, layer: str, name: str) -> str:
    return f"{lake.rstrip('/')}/{layer}/{name}"


def overwrite_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> int:
    """Replace a whole table; returns the number of its rows, counted as they are written."""
    written = Observation()
    writer = (df.observe(written, F.count(F.lit(1)).alias("rows")).write.mode("overwrite")
              .option("partitionOverwriteMode", "static"))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    if partition_by:
        keep_schema(df, path, partition_by)
    return written.get["rows"]


def keep_schema(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Add a partition without rows, so that a table that got none can be read back."""
    columns = T.StructType([f for f in df.schema.fields if f.name not in partition_by])
    folder = "/".join(f"{c}={'0001-01-01' if df.schema[c].dataType == T.DateType() else 'none'}"
                      for c in partition_by)
    target = f"{path.rstrip('/')}/{folder}"
    if not path_exists(df.sparkSession, target):
        df.sparkSession.createDataFrame([], columns).coalesce(1).write.parquet(target)


def replace_written_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace the partitions that ``df`` has rows for and leave the others."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))
    keep_schema(df, path, partition_by)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists in whichever file system it names."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(where)


RUN = "run"


def replace_run(spark: SparkSession, df: DataFrame, path: str, run_ts: dt.datetime, job: str = "") -> DataFrame:
    """Store ``df`` as the rows of the run at ``run_ts`` and return them from the table.

    Each run has a partition of its own; running it again replaces what it stored.  Jobs
    that share a table are told apart by ``job``.
    """
    run = run_ts.astimezone(dt.timezone.utc).strftime("at-%Y%m%dT%H%M%S") + job
    (df.withColumn(RUN, F.lit(run)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(RUN).parquet(path))
    stored = spark.read.schema(T.StructType([*df.schema.fields, T.StructField(RUN, T.StringType())])).parquet(path)
    return stored.filter(F.col(RUN) == run).select(*df.columns)


def stage_columns(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once in the shared workspace, for steps that each read a few columns."""
    path = new_lake(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def append_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Append rows to a table."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_table(spark: SparkSession, path: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read a table back; ``columns`` restores the column order (partition
    columns come last in a partitioned Parquet layout)."""
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df


def _dates(start, end) -> list[dt.date]:
    s = start if isinstance(start, dt.date) else dt.date.fromisoformat(str(start))
    e = end if isinstance(end, dt.date) else dt.date.fromisoformat(str(end))
    return [s + dt.timedelta(days=i) for i in range((e - s).days + 1)]


def replace_partitions(spark: SparkSession, df: DataFrame, path: str, date_col: str,
                       start, end) -> list[dt.date]:
    """Replace the ``[start, end]`` date partitions of a table with ``df``.

    Rows of ``df`` outside the range are ignored.  Dates of the range that have
    rows are replaced by dynamic partition overwrite; dates that recompute to
    no rows are overwritten with an empty partition, so stale rows never
    survive a refresh.  Partitions outside the range are left untouched, and
    re-running with the same input gives the same table.  Returns the dates
    that were emptied.
    """
    return replace_dates(spark, df.filter(F.col(date_col).between(date_lit(start), date_lit(end))), path,
                         date_col, _dates(start, end))


def replace_dates(spark: SparkSession, df: DataFrame, path: str, date_col: str,
                  dates: Sequence[dt.date]) -> list[dt.date]:
    """Replace exactly the partitions of ``dates`` with ``df``, which has rows of no other date.

    Returns the dates that were emptied.
    """
    # The dates written are observed during the write itself (at most one
    # value per date), so the data is computed only once.
    written = Observation()
    (df.observe(written, F.collect_set(date_col).alias("dates"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(date_col).parquet(path))
    present = set(written.get["dates"])
    emptied = [d for d in dates if d not in present]
    if emptied:
        empty = df.limit(0).drop(date_col)
        for d in emptied:
            (empty.write.mode("overwrite").option("partitionOverwriteMode", "static")
             .parquet(f"{path.rstrip('/')}/{date_col}={d.isoformat()}"))
    return emptied
