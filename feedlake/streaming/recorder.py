"""Commit closed batches: log their events, check their health and apply the dead-feed policy."""

import logging
from enum import StrEnum
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlake.functions.epoch import utc_date, utc_hour
from feedlake.operators.decode import decode_envelopes, is_service_event
from feedlake.operators.health import (
    BAD_BATCH_LIMIT,
    BATCH_KEY,
    compute_batch_health,
    with_bad_streak,
)
from feedlake.operators.joins import broadcast_if_small
from feedlake.operators.packing import PACKED_COLUMNS, pack, unpack
from feedlake.session import run_concurrently, small_tasks
from feedlake.sources.event_log import EventLog
from feedlake.sources.files import Location
from feedlake.sources.partitioned import PartitionedTable
from feedlake.sources.scratch import materialize
from feedlake.streaming.progress import ProgressStore

logger = logging.getLogger(__name__)

HEALTH_SCHEMA = (
    "log_source string, log_batch_id int, batch_start bigint, batch_end bigint,"
    " n_messages bigint, n_events bigint, has_heartbeat boolean, seen_worlds array<int>,"
    " n_missing int, is_bad boolean, bad_streak int, alert boolean, life int, life_batch_id int"
)
_STREAK_SCHEMA = "log_source string, last_good int, n_lives_ended int, last_life_end int, closed_until bigint"


class DeadFeedPolicy(StrEnum):
    """The action to take when a run reaches the limit of consecutive bad batches."""

    STOP = "stop"
    RELAUNCH = "relaunch"
    CONTINUE = "continue"


def run_attempt_uuid() -> Column:
    """Return a name-based UUID for a run attempt that stays the same when a batch is rewritten."""
    digest = F.md5(F.concat_ws("/", "log_source", "life"))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
    )


class Recorder:
    """The sink for a logger's or monitor's closed batches.

    A run's batches are grouped into attempts (the `life` column). An attempt ends after
    `bad_limit` consecutive bad batches, the last of which is still logged. `on_dead_feed` then
    decides whether to stop, relaunch under a new source ID with batch IDs starting from 1, or
    continue the same run.

    Events are written to `log` and one row per batch to `health_table`; both are optional. Streaks
    are persisted in `checkpoint`, so they survive restarts and a stopped run stays stopped.
    """

    def __init__(
        self,
        checkpoint: Location,
        log: EventLog | None = None,
        health_table: Location | None = None,
        on_dead_feed: DeadFeedPolicy = DeadFeedPolicy.STOP,
        bad_limit: int = BAD_BATCH_LIMIT,
    ):
        self.checkpoint = checkpoint
        self.progress = ProgressStore(checkpoint / "steps")
        self.on_dead_feed = DeadFeedPolicy(on_dead_feed)
        self._log = log
        self._health = health_table and PartitionedTable(
            health_table, HEALTH_SCHEMA, ["step"]
        )
        self._bad_limit = bad_limit

    def decode(self, messages: DataFrame) -> DataFrame:
        """Decode envelopes for `commit`. Without a log, `world_id` is the only event field read."""
        if self._log is None:
            return decode_envelopes(messages, ["world_id"], keep_unreadable=True)
        return pack(
            decode_envelopes(
                messages, keep_unreadable=True, added=self._log.added_fields
            )
        )

    def closed_runs(self) -> DataFrame:
        """Return each committed `log_source` with its latest batch end as `closed_until`."""
        return self.progress.table("streaks", _STREAK_SCHEMA).select(
            "log_source", "closed_until"
        )

    def has_seen(self, micro_batch_id: int) -> bool:
        """Return whether a micro-batch was already committed, as Spark may redeliver it."""
        return micro_batch_id <= self.progress.values.get("micro_batch", -1)

    def has_stopped_a_run(self) -> bool:
        return (
            self.on_dead_feed == DeadFeedPolicy.STOP
            and self.progress.values.get("n_alerts", 0) > 0
        )

    def commit(self, batches: DataFrame, envelopes: DataFrame, **offsets: Any) -> None:
        """Commit `batches` and the `envelopes` with matching batch keys as a single step.

        `offsets` are saved in the progress store. An interrupted step is safe to retry.
        """
        step = self.progress.begin_step()
        streaks = self.progress.table("streaks", _STREAK_SCHEMA)
        health = self._continue_lives(compute_batch_health(batches, envelopes), streaks)
        health = materialize(health, step / "health")
        active = (
            health.filter("life = 1")
            if self.on_dead_feed == DeadFeedPolicy.STOP
            else health
        )

        writes = [
            partial(
                materialize, self._latest_streaks(health, streaks), step / "streaks"
            )
        ]
        if self._log:
            writes.append(
                partial(self._log.add_batches, self._log_rows(envelopes, active))
            )
        if self._health:
            writes.append(partial(self._store_health, active))
        with small_tasks(envelopes.sparkSession):
            new_alerts, *_ = run_concurrently(
                step.spark, [partial(self._report, active), *writes]
            )

        n_alerts = self.progress.values.get("n_alerts", 0) + new_alerts
        self.progress.finish_step(step, n_alerts=n_alerts, **offsets)

    def _ends_life(self) -> Column:
        return F.col("is_bad") & (F.col("bad_streak") % self._bad_limit == 0)

    def _continue_lives(self, health: DataFrame, streaks: DataFrame) -> DataFrame:
        preceding = (
            Window.partitionBy("log_source")
            .orderBy("log_batch_id")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        attempt_end = F.when(self._ends_life(), F.col("log_batch_id"))
        n_prior_attempts = F.count(attempt_end).over(preceding) + F.coalesce(
            "n_lives_ended", F.lit(0)
        )
        prior_attempt_end = F.coalesce(
            F.max(attempt_end).over(preceding), "last_life_end", F.lit(0)
        )
        with_streaks = with_bad_streak(
            health.join(streaks, "log_source", "left"), F.col("last_good")
        )
        return with_streaks.select(
            *health.columns,
            "bad_streak",
            (F.col("bad_streak") == self._bad_limit).alias("alert"),
            (n_prior_attempts + 1).cast("int").alias("life"),
            (F.col("log_batch_id") - prior_attempt_end).alias("life_batch_id"),
        )

    def _latest_streaks(self, health: DataFrame, streaks: DataFrame) -> DataFrame:
        updates = health.select(
            "log_source",
            (F.col("log_batch_id") - F.col("bad_streak")).alias("last_good"),
            F.when(self._ends_life(), F.col("life")).alias("n_lives_ended"),
            F.when(self._ends_life(), F.col("log_batch_id")).alias("last_life_end"),
            F.col("batch_end").alias("closed_until"),
        )
        max_exprs = (F.max(name).alias(name) for name in streaks.columns[1:])
        return streaks.unionByName(updates).groupBy("log_source").agg(*max_exprs)

    def _log_rows(self, envelopes: DataFrame, health: DataFrame) -> DataFrame:
        keys = [F.col(name) for name in BATCH_KEY]
        if self.on_dead_feed == DeadFeedPolicy.RELAUNCH:
            keys = [
                run_attempt_uuid().alias("log_source"),
                F.col("life_batch_id").alias("log_batch_id"),
            ]
        partition = F.struct(
            utc_date("batch_end").alias("log_date"),
            utc_hour("batch_end").alias("log_hour"),
            *keys,
        )
        return unpack(
            envelopes.filter(is_service_event())
            .join(
                broadcast_if_small(
                    health.select(*BATCH_KEY, partition.alias("folder"))
                ),
                BATCH_KEY,
            )
            .select(*PACKED_COLUMNS, *self._log.added_fields, "folder.*")
        )

    def _store_health(self, health: DataFrame) -> None:
        # A step retried after a crash may close different batches, so overwrite its partition.
        step = self.progress.next_step
        self._health.replace(
            health.withColumn("step", F.lit(step)), drop=[f"step={step}"]
        )

    def _report(self, health: DataFrame) -> int:
        """Log a warning per bad batch and an error per dead-feed alert; return the alert count."""
        n_alerts = 0
        for batch in health.filter("is_bad").toLocalIterator():
            logger.warning(
                "bad batch %d of %s: streak %d, heartbeat %s, worlds seen %s",
                batch.log_batch_id,
                batch.log_source,
                batch.bad_streak,
                "present" if batch.has_heartbeat else "missing",
                batch.seen_worlds,
            )
            if batch.alert:
                n_alerts += 1
                logger.error(
                    "the feed of %s looks dead at batch %d; action: %s",
                    batch.log_source,
                    batch.log_batch_id,
                    self.on_dead_feed,
                )
        return n_alerts
