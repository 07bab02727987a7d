"""Lake tables: names, declared schemas, scans and sinks.

A lake is a folder holding one table per name (``<root>/<name>.parquet`` for
Parquet).  Scans select before anything else so Parquet column pruning and
filter pushdown reach the files.  Sinks write once per run; the format is a
parameter so a transactional table format can be used where it is installed.
"""

from __future__ import annotations

import logging
import time
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.session import accept_repeated_keys, ship_package, use_utc

logger = logging.getLogger(__name__)

AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType(), False),
        T.StructField("paper_id", T.StringType()),
        T.StructField("storage_path", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)
PAPERS_SCHEMA = T.StructType(
    [
        T.StructField("paper_id", T.StringType(), False),
        T.StructField("title", T.StringType()),
        T.StructField("abstract", T.StringType()),
        T.StructField("full_text", T.StringType()),
        T.StructField("processed_timestamp", T.TimestampType()),
    ]
)
CHUNKS_SCHEMA = T.StructType(
    [
        T.StructField("chunk_id", T.StringType(), False),
        T.StructField("paper_id", T.StringType(), False),
        T.StructField("title", T.StringType()),
        T.StructField("chunk_index", T.IntegerType(), False),
        T.StructField("chunk_text", T.StringType()),
        T.StructField("vector_string", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)
RAW_SCHEMA = T.StructType(
    [
        T.StructField("storage_path", T.StringType(), False),
        T.StructField("paper_id", T.StringType(), False),
        T.StructField("ingestion_date", T.DateType(), False),
        T.StructField("content", T.BinaryType(), False),
        T.StructField("modified", T.TimestampType(), False),
    ]
)
FEED_RESPONSES_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType(), False),
        T.StructField("keyword", T.StringType()),
        T.StructField("max_results", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType(), False),
        T.StructField("http_status", T.IntegerType(), False),
        T.StructField("body", T.StringType()),
    ]
)
SPAN_MESSAGES_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.LongType(), False),
        T.StructField("subscription", T.StringType(), False),
        T.StructField("publish_time", T.TimestampType(), False),
        T.StructField("received_at", T.TimestampType(), False),
        T.StructField("delivery_attempt", T.IntegerType(), False),
        T.StructField("ordering_key", T.StringType()),
        T.StructField("payload", T.StringType()),
    ]
)
LANDING_OBJECTS_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), False),
        T.StructField("size_bytes", T.LongType(), False),
        T.StructField("modified", T.TimestampType(), False),
        T.StructField("storage_class", T.StringType(), False),
    ]
)

SCHEMAS = {
    "audit_events": AUDIT_SCHEMA,
    "papers": PAPERS_SCHEMA,
    "chunks": CHUNKS_SCHEMA,
    "raw_documents": RAW_SCHEMA,
    "feed_responses": FEED_RESPONSES_SCHEMA,
    "span_messages": SPAN_MESSAGES_SCHEMA,
    "landing_objects": LANDING_OBJECTS_SCHEMA,
}


def nullable(schema: T.StructType) -> T.StructType:
    """The schema as Parquet reads it back: every field nullable."""
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in schema])


@dataclass(frozen=True)
class Lake:
    """A folder of tables of one format."""

    spark: SparkSession
    root: str
    fmt: str = "parquet"

    def __post_init__(self) -> None:
        use_utc(self.spark)
        accept_repeated_keys(self.spark)
        ship_package(self.spark)

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.{self.fmt}"

    def table(self, name: str) -> DataFrame:
        """Scan the current snapshot of a table, replaced or not."""
        return self.spark.read.format(self.fmt).load(current_path(self.spark, self.path(name), self.fmt))

    def table_or_empty(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """Tolerant scan: a table that does not exist yet reads as empty.

        Only a missing path counts as empty; any other read error is raised.
        """
        schema = schema or SCHEMAS[name]
        try:
            return self.table(name)
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                raise
            return self.spark.createDataFrame([], nullable(schema))

    def append(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> int:
        """Append rows to a table of this lake and return how many were written."""
        return append(df, self.path(name), self.fmt, partition_by)

    def exists(self, name: str) -> bool:
        try:
            self.table(name)
            return True
        except AnalysisException:
            return False


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan table ``name`` of the lake at ``root``."""
    return Lake(spark, root).table(name)


def required(c: Column | str, name: str | None = None) -> Column:
    """A column whose nulls are an error, as a non-nullable field demands."""
    col = F.col(c) if isinstance(c, str) else c
    label = name or (c if isinstance(c, str) else "value")
    return F.coalesce(col, F.raise_error(F.lit(f"required column {label} is null")))


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Rows in a fixed schema: cast every field, fail on nulls in required ones."""
    cols = []
    for f in schema:
        c = F.col(f.name).cast(f.dataType)
        if not f.nullable:
            c = required(c, f.name)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def append(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> int:
    """Append sink; creates the table on first write, and adds to the newest version of a replaced one.

    Rows of a partitioned table are rebalanced first, so the number of files
    follows from each partition's bytes (and the session's advisory partition
    size), not from the number of tasks.  Returns the rows written, which are
    counted on the way.
    """
    path = current_path(df.sparkSession, path, fmt)
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    seen = Observation()
    w = df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("append").format(fmt)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)
    rows = seen.get["rows"]
    logger.info("%d rows written to %s", rows, path)
    return rows


TRANSACTIONAL_FORMATS = ("delta", "iceberg", "hudi")
#: Version folders begin with an underscore and have no "=", so that Spark doesn't list them as part of the table around them.
VERSION_PREFIX = "_version-"
#: Names that earlier releases gave to version folders.
OLD_VERSION_PREFIX = "_v="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def replace_table(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Replace a table so readers see either the old or the new rows.

    Transactional formats overwrite in one commit.  For plain files the rows
    go to a new version folder under ``path``, which listings of the table
    skip; Spark writes the folder's ``_SUCCESS`` marker last, and readers
    (``Lake.table``, ``read_current``) only follow the newest folder that has
    one.  A table that was never replaced keeps its files and reads as before
    until then.  Old versions are left for the operator's retention.
    """
    if fmt in TRANSACTIONAL_FORMATS:
        df.write.format(fmt).mode("overwrite").save(path)
        return path
    version = f"{path.rstrip('/')}/{VERSION_PREFIX}{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    df.write.format(fmt).mode("errorifexists").save(version)
    return version


def current_version(spark: SparkSession, path: str) -> str | None:
    """The newest committed version folder of a replaced table, or None."""
    fs, p, jvm = _fs(spark, path)
    if not fs.exists(p):
        return None
    names = [st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory()]
    # After either prefix comes the time of the write.
    written = [(name.removeprefix(prefix), name) for name in names for prefix in (VERSION_PREFIX, OLD_VERSION_PREFIX) if name.startswith(prefix)]
    for _, name in sorted(written, reverse=True):
        if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/{name}/_SUCCESS")):
            return f"{path.rstrip('/')}/{name}"
    return None


def current_path(spark: SparkSession, path: str, fmt: str = "parquet") -> str:
    """The folder that holds a table's current rows: its newest version, or the table itself if it was never replaced."""
    return path if fmt in TRANSACTIONAL_FORMATS else current_version(spark, path) or path


def read_current(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read the current rows of a table written by ``replace_table``."""
    if fmt in TRANSACTIONAL_FORMATS:
        return spark.read.format(fmt).load(path)
    version = current_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no committed version under {path}")
    return spark.read.format(fmt).load(version)
