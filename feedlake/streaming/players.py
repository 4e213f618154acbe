"""Live tables of character activity from the raw log, unaffected by duplicates across loggers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlake.functions.epoch import floor_to
from feedlake.functions.events import is_assist, is_kill, is_event_type, is_valid_id
from feedlake.streaming.live_table import PERIOD_SECONDS, LiveTable


def _character_rows(log: DataFrame) -> DataFrame:
    return log.filter(is_valid_id("character_id") & F.isnotnull("timestamp"))


def _periods_between(start_ts: Column, end_ts: Column, period_seconds: int) -> Column:
    """Explode into one row per period that overlaps the range `start_ts` to `end_ts`, inclusive."""
    bounds = (floor_to(ts, period_seconds) for ts in (start_ts, end_ts))
    return F.explode(F.sequence(*bounds, F.lit(period_seconds)))


def world_population(
    window_seconds: int = 900,
    slide_seconds: int = 300,
    period_seconds: int = PERIOD_SECONDS,
) -> LiveTable:
    """Define a table of exact distinct character counts per world and sliding window."""
    if window_seconds % slide_seconds:
        raise ValueError("the window must be a whole number of slides")
    last_window = F.col("slide_start")
    first_window = last_window - (window_seconds - slide_seconds)

    def narrow(log: DataFrame) -> DataFrame:
        slide_start = floor_to("timestamp", slide_seconds).alias("slide_start")
        events_with_world = _character_rows(log).filter("world_id IS NOT NULL")
        return events_with_world.select("world_id", "character_id", slide_start)

    def summarize(activity: DataFrame) -> DataFrame:
        periods = _periods_between(first_window, last_window, period_seconds)
        return activity.distinct().withColumn("period", periods)

    def combine(activity: DataFrame) -> DataFrame:
        windows = F.sequence(first_window, last_window, F.lit(slide_seconds))
        return (
            activity.withColumn("window_start", F.explode(windows))
            .filter(floor_to("window_start", period_seconds) == F.col("period"))
            .groupBy("period", "world_id", "window_start")
            .agg(F.count_distinct("character_id").alias("n_characters"))
        )

    return LiveTable(narrow, summarize, combine)


def _merge_spans(spans: DataFrame, keys: list[str], gap_seconds: int) -> DataFrame:
    """Merge each key's disjoint activity spans into sessions when at most `gap_seconds` apart."""
    window = Window.partitionBy(*keys).orderBy("start_ts")
    gap = F.col("start_ts") - F.lag("end_ts").over(window)
    return (
        spans.withColumn("is_new", gap > gap_seconds)
        .withColumn("session", F.count_if("is_new").over(window))
        .groupBy(*keys, "session")
        .agg(
            F.min("start_ts").alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
            F.sum("n_active_seconds").alias("n_active_seconds"),
        )
        .drop("session")
    )


def activity_sessions(
    gap_seconds: int = 900, period_seconds: int = PERIOD_SECONDS
) -> LiveTable:
    """Define a table of play sessions, split only by inactivity gaps longer than `gap_seconds`.

    Sessions are stored split at period boundaries and merged on read. This limits each window
    partition to one period's seconds or one character's partial sessions, even for very active
    characters.
    """

    def narrow(log: DataFrame) -> DataFrame:
        return _character_rows(log).select("character_id", "timestamp")

    def summarize(activity: DataFrame) -> DataFrame:
        return activity.distinct().withColumn(
            "period", floor_to("timestamp", period_seconds)
        )

    def combine(activity: DataFrame) -> DataFrame:
        keys = ["character_id", "period"]
        event_ts = F.col("timestamp").cast("bigint")
        spans = (
            activity.repartition(*keys)
            .distinct()
            .withColumns(
                {"start_ts": event_ts, "end_ts": event_ts, "n_active_seconds": F.lit(1)}
            )
        )
        return _merge_spans(spans, keys, gap_seconds)

    def present(partial_sessions: DataFrame) -> DataFrame:
        return _merge_spans(partial_sessions, ["character_id"], gap_seconds)

    return LiveTable(narrow, summarize, combine, present)


def kill_assists(
    within_seconds: int = 5, period_seconds: int = PERIOD_SECONDS
) -> LiveTable:
    """Define a table of kills with the assists on each victim up to `within_seconds` later."""
    delays = range(within_seconds + 1)
    death_key = ["period", "victim_id", "kill_ts"]

    def narrow(log: DataFrame) -> DataFrame:
        is_kill_event = is_kill()
        is_valid_assist = is_assist() & is_valid_id("other_id")
        return (
            _character_rows(log)
            .filter(
                is_event_type("Death", "Experience") & (is_kill_event | is_valid_assist)
            )
            .withColumn("is_kill", is_kill_event)
            .selectExpr(
                "is_kill",
                "if(is_kill, attacker_character_id, character_id) AS actor_id",
                "if(is_kill, character_id, other_id) AS victim_id",
                "bigint(timestamp) AS timestamp",
            )
        )

    def summarize(events: DataFrame) -> DataFrame:
        # An assist early in a period may belong to a kill in the previous period.
        earliest_kill = F.col("timestamp") - F.when(F.col("is_kill"), 0).otherwise(
            within_seconds
        )
        periods = _periods_between(earliest_kill, F.col("timestamp"), period_seconds)
        return events.distinct().withColumn("period", periods)

    def combine(events: DataFrame) -> DataFrame:
        # Avoid a many-to-many join between a death's killers and assisters: count assisters by
        # delay, then subtract each killer's own assist, if any, from those counts.
        candidate_delays = F.when(F.col("is_kill"), F.lit([0])).otherwise(
            F.lit(list(delays))
        )
        participants = (
            events.withColumn("delay", F.explode(candidate_delays))
            .withColumn("kill_ts", F.col("timestamp") - F.col("delay"))
            .groupBy(*death_key, "actor_id")
            .agg(
                F.bool_or("is_kill").alias("is_killer"),
                F.min(F.when(~F.col("is_kill"), F.col("delay"))).alias("delay"),
            )
        )
        assist_counts = participants.groupBy(*death_key).agg(
            *(
                F.count_if(F.col("delay") == delay).alias(f"after_{delay}")
                for delay in delays
            )
        )
        other_assists = [
            F.col(f"after_{delay}") - F.col("delay").eqNullSafe(delay).cast("int")
            for delay in delays
        ]
        first_delay = F.coalesce(
            *(F.when(other_assists[delay] > 0, delay) for delay in delays)
        )
        return (
            participants.filter("is_killer")
            .join(assist_counts, death_key)
            .select(
                F.col("actor_id").alias("killer_id"),
                "victim_id",
                "kill_ts",
                sum(other_assists).alias("n_helpers"),
                (F.col("kill_ts") + first_delay).alias("first_assist_ts"),
                "period",
            )
        )

    return LiveTable(narrow, summarize, combine)
