"""Reports on event volume, character activity and retention."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlake.functions.events import is_kill, is_event_type, is_valid_id, sum_if
from feedlake.operators.ordered import previous_non_null, running_sum, scan_in_order
from feedlake.operators.ranges import date_span, explode_range
from feedlake.sources.scratch import materialize

WEEK_DAYS = 7


def volume_rollup(archive: DataFrame) -> DataFrame:
    """Roll up event counts from date, world and event type (`level` 0) to the grand total (3)."""
    keys = ["date", "world_id", "event_name"]
    base_counts = archive.groupBy(*keys).agg(
        F.count("*").alias("n_rows"),
        F.sum("_repeated").alias("n_events"),
        F.count_if(F.col("_repeated") > 1).alias("n_repeating"),
        F.max("_repeated").alias("max_repeated"),
    )
    return (
        base_counts.rollup(*keys)
        .agg(
            F.bit_count(F.grouping_id()).alias("level"),
            *(
                F.sum(name).alias(name)
                for name in ("n_rows", "n_events", "n_repeating")
            ),
            F.max("max_repeated").alias("max_repeated"),
        )
        .select("level", *base_counts.columns)
    )


def daily_summary(archive: DataFrame) -> DataFrame:
    """Aggregate events, kills, headshots, deaths and experience per character and date."""
    # A kill involves two characters; exploding both from one row avoids a second scan and a join.
    participants = F.array(
        "character_id", F.when(is_kill(), F.col("attacker_character_id"))
    )
    is_subject = F.col("role") == 0
    is_killer = F.col("role") == 1
    earned_xp = F.col("amount") * F.col("_repeated")
    return (
        archive.select("*", F.posexplode(participants).alias("role", "character"))
        .filter(is_valid_id("character"))
        .groupBy(F.col("character").alias("character_id"), "date")
        .agg(
            sum_if(is_subject).alias("n_events"),
            sum_if(is_killer).alias("n_kills"),
            sum_if(is_killer & F.col("is_headshot")).alias("n_headshots"),
            sum_if(is_subject & is_event_type("Death")).alias("n_deaths"),
            sum_if(is_subject & is_event_type("Experience"), earned_xp).alias(
                "experience"
            ),
        )
    )


def most_active_character(archive: DataFrame) -> int | None:
    """Return the ID of the character with the most stored rows, breaking ties by lowest ID."""
    counts = archive.filter(is_valid_id("character_id")).groupBy("character_id").count()
    top_row = counts.orderBy(F.desc("count"), "character_id").first()
    return top_row.character_id if top_row else None


def timeline(archive: DataFrame, character_id: int | None) -> DataFrame:
    """Return one character's activity per second.

    Archive files are sorted by character, which enables data skipping in the scan.
    """
    earned_xp = F.col("amount") * F.col("_repeated")
    per_second = (
        archive.filter(F.col("character_id") == F.lit(character_id))
        .groupBy("character_id", "timestamp")
        .agg(
            F.sum("_repeated").alias("n_events"),
            sum_if(is_event_type("Experience"), earned_xp).alias("experience"),
        )
    )
    return scan_in_order(
        per_second,
        ["character_id"],
        "timestamp",
        step=running_sum(F.lit(1)),
        experience_so_far=running_sum("experience"),
        last_active=previous_non_null(F.col("timestamp").cast("bigint")),
    ).select(
        "character_id",
        "timestamp",
        "step",
        "n_events",
        "experience",
        "experience_so_far",
        (F.col("timestamp") - F.col("last_active")).alias("idle_seconds"),
    )


def active_days(archive: DataFrame, *keys: str) -> DataFrame:
    """Return each character's distinct active dates, grouped by the columns in `keys`."""
    return (
        archive.filter(is_valid_id("character_id"))
        .select(*keys, "character_id", "date")
        .distinct()
    )


def rolling_active_characters(archive: DataFrame) -> DataFrame:
    """Compute exact daily, weekly and first-time active character counts per world and date."""
    first_date, last_date = date_span(archive)
    window = Window.partitionBy("world_id", "character_id").orderBy("date")
    # Carry each active day forward for up to a week, stopping before the character's next one.
    # A character then appears at most once per date, so plain counts equal distinct counts.
    days_covered = F.least(
        F.datediff(F.lead("date").over(window), "date"), F.lit(WEEK_DAYS)
    )
    counts = materialize(
        active_days(archive.filter("world_id IS NOT NULL"), "world_id")
        .withColumns(
            {"days": days_covered, "is_first": F.row_number().over(window) == 1}
        )
        .withColumn("age", F.explode(F.expr("sequence(0, days - 1)")))
        .groupBy("world_id", F.date_add("date", F.col("age")).alias("date"))
        .agg(
            F.count_if(F.col("age") == 0).alias("n_day"),
            F.count("*").alias("n_week"),
            F.count_if((F.col("age") == 0) & F.col("is_first")).alias("n_new"),
        )
    )
    worlds = counts.select("world_id").distinct()
    return (
        explode_range(worlds, "day", F.lit(0), F.lit((last_date - first_date).days))
        .select(
            "world_id",
            F.date_add(F.lit(first_date), F.col("day").cast("int")).alias("date"),
        )
        .join(counts, ["world_id", "date"], "left")
        .fillna(0, ["n_day", "n_week", "n_new"])
    )


def cohort_retention(archive: DataFrame) -> DataFrame:
    """Compute daily retention for each cohort of characters first seen on the same date."""
    _, last_date = date_span(archive)
    active_counts = (
        active_days(archive)
        .withColumn(
            "cohort_date", F.min("date").over(Window.partitionBy("character_id"))
        )
        .groupBy("cohort_date", F.datediff("date", "cohort_date").alias("day"))
        .agg(F.count("*").alias("n"))
    )
    # Fill gaps: each active day also generates the inactive days up to the cohort's next one.
    window = Window.partitionBy("cohort_date").orderBy("day")
    last_day = F.datediff(F.lit(last_date), "cohort_date")
    span_end = F.coalesce(F.lead("day").over(window) - 1, last_day)
    spans = active_counts.withColumns(
        {"n_cohort": F.first("n").over(window), "until": span_end}
    )
    n_active = F.when(F.col("days_since") == F.col("day"), F.col("n")).otherwise(0)
    return explode_range(spans, "days_since", F.col("day"), F.col("until")).select(
        "cohort_date",
        F.col("days_since").cast("int"),
        "n_cohort",
        n_active.alias("n_active"),
        (n_active / F.col("n_cohort")).alias("retention"),
    )


def experience_by_source(archive: DataFrame) -> DataFrame:
    """Return the total experience and top-earning character per world and experience source."""
    character_totals = (
        archive.filter(
            is_event_type("Experience")
            & F.isnotnull("amount")
            & is_valid_id("character_id")
        )
        .groupBy("world_id", "experience_id", "character_id")
        .agg(
            F.sum("_repeated").alias("n_events"),
            F.sum(F.col("amount") * F.col("_repeated")).alias("earned"),
        )
    )
    return character_totals.groupBy("world_id", "experience_id").agg(
        F.sum("n_events").alias("n_events"),
        F.sum("earned").alias("total_amount"),
        F.count("*").alias("n_characters"),
        F.expr("min_by(character_id, (-earned, character_id))").alias(
            "top_character_id"
        ),
        F.max("earned").alias("top_amount"),
    )


def heavy_characters(archive: DataFrame, min_percent: float = 1) -> DataFrame:
    """Find heavy hitters: characters with at least `min_percent` of their world's events.

    The counts are exact. Archive files are sorted by character, so partial aggregation already
    reduces each task's input to one row per character.
    """
    counts = (
        archive.filter(is_valid_id("character_id") & F.isnotnull("world_id"))
        .groupBy("world_id", "character_id")
        .agg(F.sum("_repeated").alias("n_events"))
    )
    totals = counts.groupBy("world_id").agg(F.sum("n_events").alias("world_events"))
    is_heavy_hitter = F.col("n_events") * 100 >= F.col("world_events") * min_percent
    return counts.join(totals, "world_id").filter(is_heavy_hitter)
