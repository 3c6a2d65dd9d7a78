"""Continuous processing of human price overrides.

Requests are read as a stream in arrival order. Repeats and retries of a
request id within the watermark delay count once: a small stateful step for each
bucket of request ids keeps the earliest received copy, breaking ties between copies
received at the same instant exactly as the batch operator does, and forgets
an id once the watermark passes. Each request is judged against the
static recommendation log (a stream-static join on the id), accepted ones
are appended to the feedback log, and every judged request (rejects with
their reason) is written per micro-batch, replacing a replayed batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from elastica.operators import feedback
from elastica.schemas import OVERRIDE_REQUESTS
from elastica.session import ship_library
from elastica.sources import feedback as feedback_io

# Order of copies of one request: the same keys, nulls last, as dedupe_requests.
_COPY_ORDER = ["received_at", "submitted_at", "recommendation_id", "human_price", "notes", "reviewer_name"]
_REQUEST_COLUMNS = [f.name for f in OVERRIDE_REQUESTS.fields]
#: Groups that request ids are dealt to: a call of the state function costs far more than a request.
BUCKETS = 1024


def _first_copies(delay_ms: int):
    """State function that passes on the first copy of each request of a bucket, and remembers its id for ``delay_ms``."""

    def first_copies(key, batches: Iterator[pd.DataFrame], state):
        if state.hasTimedOut:
            state.remove()
            return
        ids, until = state.get if state.exists else ([], [])
        rows = pd.concat(list(batches))
        rows = rows[~rows["request_id"].isin(ids)]
        first = rows.sort_values(_COPY_ORDER, na_position="last", kind="stable").drop_duplicates("request_id")
        expiry = first["received_at"].to_numpy(dtype="datetime64[ms]").astype("int64") + delay_ms
        ids, until = [*ids, *first["request_id"]], [*until, *expiry.tolist()]
        kept = [(name, at) for name, at in zip(ids, until) if at > state.getCurrentWatermarkMs()]
        if kept:
            state.update(tuple(map(list, zip(*kept))))
            state.setTimeoutTimestamp(max(at for _, at in kept))
        elif state.exists:
            state.remove()
        yield first[_REQUEST_COLUMNS]

    return first_copies


def start_override_stream(
    spark: SparkSession,
    source_dir: str,
    log: DataFrame,
    judged_dir: str,
    feedback_log_dir: str,
    checkpoint_dir: str,
    delay: str = "5 days",
    files_per_batch: int = 1000,
):
    """Process every request file now in ``source_dir`` and stop; call again to resume."""
    ship_library(spark)
    delay_ms = int(pd.Timedelta(delay).total_seconds() * 1000)
    requests = (
        spark.readStream.schema(OVERRIDE_REQUESTS)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
        .withWatermark("received_at", delay)
        .withColumn("bucket", F.pmod(F.crc32("request_id"), F.lit(BUCKETS)))
        .groupBy("bucket")
        .applyInPandasWithState(
            _first_copies(delay_ms), OVERRIDE_REQUESTS, "ids array<string>, until array<long>", "append", GroupStateTimeout.EventTimeTimeout
        )
    )
    judged = feedback.match_overrides(requests, log)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        batch.write.mode("overwrite").parquet(f"{judged_dir.rstrip('/')}/batch={batch_id:012d}")
        records = feedback.feedback_records(batch)
        feedback_io.feedback_json(records).write.mode("overwrite").text(
            f"{feedback_log_dir.rstrip('/')}/batch={batch_id:012d}"
        )
        batch.unpersist()

    query = (
        judged.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def read_judged(spark: SparkSession, judged_dir: str) -> DataFrame:
    return spark.read.option("recursiveFileLookup", "true").parquet(judged_dir).select(*feedback.OVERRIDE_COLUMNS)
