"""Live feed ingestion: each streaming trigger is committed to a `Recorder` as one batch."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.functions.epoch import floor_to
from feedlake.operators.health import BATCH_KEY, DEFAULT_INTERVAL_SECONDS
from feedlake.session import cached
from feedlake.streaming.live_table import start_stream
from feedlake.streaming.recorder import Recorder


def ingest_stream(
    messages: DataFrame,
    recorder: Recorder,
    interval_seconds: int = DEFAULT_INTERVAL_SECONDS,
) -> str:
    """Ingest a stream of `value` strings until the recorder stops the run; return the source ID.

    The ID is a UUID stored in the checkpoint, so a restart resumes the same source and a new
    checkpoint creates a new one.
    """
    spark = messages.sparkSession
    source_id_file = recorder.checkpoint / "source.json"
    if not source_id_file.exists():
        source_id_file.write_json(str(uuid.uuid4()))
    source_id = source_id_file.read_json()

    def commit_micro_batch(batch_df: DataFrame, micro_batch_id: int) -> None:
        if recorder.has_seen(micro_batch_id) or recorder.has_stopped_a_run():
            return
        key_columns = {
            "log_source": F.lit(source_id),
            "log_batch_id": F.lit(micro_batch_id + 1),
        }
        end = floor_to(F.unix_seconds("triggered_at"), interval_seconds)
        with cached(recorder.decode(batch_df).withColumns(key_columns)) as decoded:
            batch_bounds = decoded.filter("is_tick").select(
                *BATCH_KEY,
                (end - interval_seconds).alias("batch_start"),
                end.alias("batch_end")
            )
            recorder.commit(
                batch_bounds, decoded.filter("NOT is_tick"), micro_batch=micro_batch_id
            )

    # Spark skips triggers with no input. One tick per trigger ensures empty batches are recorded.
    ticks = spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    stream = (
        messages.select(F.col("value").cast("string"), F.lit(False).alias("is_tick"))
        .union(ticks.select(F.lit(None).cast("string"), F.lit(True)))
        .withColumn("triggered_at", F.current_timestamp())
    )
    query = start_stream(
        stream, commit_micro_batch, recorder.checkpoint, interval_seconds
    )
    try:
        while not recorder.has_stopped_a_run() and not query.awaitTermination(1):
            pass
    finally:
        query.stop()
    return source_id
