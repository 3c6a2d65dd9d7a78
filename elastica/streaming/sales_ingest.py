"""Continuous ingest of daily sales files into the clean history.

A streaming aggregation keeps, per ``(series_id, date)``, the row with the
greatest ``loaded_at`` (ties: quantity, then price), exactly as the batch
load does. A watermark on the business date bounds the state: a series-day
more than ``lateness`` behind the newest date seen is final and its state is
dropped. Each micro-batch's updated keys go to their own folder of the
changes table (overwritten if the batch is replayed, so a restart never
duplicates rows); the clean history is the latest change per key. After a run
``publish_history`` writes it, and the quarantine, as tables that readers use as
they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from elastica.functions.columns import nan_to_null
from elastica.operators.cleaning import SALES_COLUMNS, read_clean_history, split_loads, write_clean_history
from elastica.schemas import DAILY_SALES

_ORDER = ["loaded_at", "quantity_sold", "price"]


def _packed() -> F.Column:
    rest = [c for c in SALES_COLUMNS if c not in _ORDER + ["series_id", "date"]]
    return F.struct(*[F.col(c) for c in _ORDER + rest])


def start_sales_ingest(
    spark: SparkSession,
    source_dir: str,
    changes_dir: str,
    checkpoint_dir: str,
    lateness: str = "41 days",
    files_per_batch: int = 1000,
):
    """Process every file now in ``source_dir`` and stop; call again to resume."""
    stream = (
        spark.readStream.schema(DAILY_SALES)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
        .withColumn("_event", F.col("date").cast("timestamp"))
        .withWatermark("_event", lateness)
    )
    latest = stream.groupBy("series_id", "date", "_event").agg(F.max(_packed()).alias("row"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (
            batch.select("series_id", "date", "row")
            .write.mode("overwrite")
            .parquet(f"{changes_dir.rstrip('/')}/batch={batch_id:012d}")
        )

    query = (
        latest.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def _latest_changes(spark: SparkSession, changes_dir: str) -> DataFrame:
    changes = spark.read.option("recursiveFileLookup", "true").parquet(changes_dir)
    latest = changes.groupBy("series_id", "date").agg(F.max("row").alias("row"))
    cols = [F.col(f"row.{c}").alias(c) if c not in ("series_id", "date") else F.col(c) for c in SALES_COLUMNS]
    return latest.select(*cols).withColumn("temperature", nan_to_null("temperature"))


def publish_history(spark: SparkSession, changes_dir: str, history_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write the clean history and the quarantine as of now under ``history_dir``; returns both read back.

    The clean history is partitioned by year. Give each run a folder of its own,
    so that readers of the previous one are not disturbed.
    """
    folder = history_dir.rstrip("/")
    _latest_changes(spark, changes_dir).write.parquet(f"{folder}/latest")
    clean, quarantine = split_loads(spark.read.parquet(f"{folder}/latest"))
    write_clean_history(clean, f"{folder}/clean")
    quarantine.write.parquet(f"{folder}/quarantine")
    return read_clean_history(spark, f"{folder}/clean"), spark.read.parquet(f"{folder}/quarantine")
