"""Session settings for operators that pass whole texts to Python workers."""

from __future__ import annotations

from pyspark.sql import SparkSession

from strata.session import ship_package

#: Rows and bytes in an Arrow batch.  Texts are long, and each worker holds a batch in several forms at once.
BATCH_ROWS, BATCH_BYTES = 1000, 4 << 20


def prepare_workers(spark: SparkSession) -> None:
    """Make the package importable on executors and keep the batches of texts small."""
    ship_package(spark)
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(size)) <= BATCH_ROWS:
        spark.conf.set(size, str(BATCH_ROWS))
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
