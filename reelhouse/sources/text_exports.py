"""Landing of exports that arrive as text (CSV or JSON lines).

Every value is read as text first and then cast to the feed's declared type, so
nothing is inferred and no value is lost: a record with a value that doesn't fit its
column goes to the feed's quarantine table together with its original text, all
others go to the raw table.  Both tables keep one partition for each run, which a
repeated run replaces.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.functions import ts_lit
from reelhouse.operators.quality import enforce_schema
from reelhouse.sources.feeds import FEED_SCHEMAS
from reelhouse.sources.ingest import LANDED_AT, RUN_COL, SOURCE_FILE, run_id

PAYLOAD = "payload"
FAILURES = "cast_failures"

#: Quotes are doubled inside quoted values, outer spaces belong to the value.
CSV_FORMAT = {"header": "true", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false",
              "ignoreTrailingWhiteSpace": "false"}
#: Unquoted empty values are NULL and quoted ones empty text; the sign that stands for NULL
#: while a file is parsed can't occur in a text.  Values may hold line breaks, so a file is
#: parsed by one task: large exports should come as several files.
CSV_READER = CSV_FORMAT | {"multiLine": "true", "enforceSchema": "false", "nullValue": "\0", "emptyValue": ""}
READERS = {"csv": CSV_READER, "json": {}}


def read_text_export(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "csv") -> DataFrame:
    """The records of an export with the columns of ``schema``, all as text.

    A CSV file whose header doesn't name these columns in this order is an error.
    """
    as_text = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    return spark.read.schema(as_text).options(**READERS[fmt]).format(fmt).load(path)


def land_text_export(spark: SparkSession, path: str, bronze: str, feed: str, run_ts: dt.datetime,
                     fmt: str = "csv") -> DataFrame:
    """Land one export; returns the run's records, typed, with ``rejected_columns``.

    Accepted records are stored in ``{bronze}/{feed}``, rejected ones in
    ``{bronze}/quarantine_{feed}`` with the names of the columns that didn't fit and the
    record's text as JSON.
    """
    schema, run = FEED_SCHEMAS[feed], run_id(run_ts)
    text = read_text_export(spark, path, schema, fmt).select(
        "*", F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias(PAYLOAD),
        F.col("_metadata.file_path").alias(SOURCE_FILE))
    kept = T.StructType([*schema.fields, *[T.StructField(c, T.StringType()) for c in (PAYLOAD, SOURCE_FILE)]])
    typed = enforce_schema(text, kept).withColumns({LANDED_AT: ts_lit(run_ts), RUN_COL: F.lit(run)})
    fits = F.size(FAILURES) == 0
    root = bronze.rstrip("/")

    def stored(rows: DataFrame, table: str) -> DataFrame:
        target = f"{root}/{table}/{RUN_COL}={run}"
        rows.drop(RUN_COL).write.mode("overwrite").parquet(target)
        return spark.read.schema(rows.drop(RUN_COL).schema).parquet(target)

    accepted = stored(typed.filter(fits).drop(PAYLOAD, FAILURES), feed)
    rejected = stored(typed.filter(~fits), f"quarantine_{feed}")
    none = F.array().cast("array<string>")
    return accepted.select(*schema.names, none.alias("rejected_columns")).unionByName(
        rejected.select(*schema.names, F.col(FAILURES).alias("rejected_columns")))
