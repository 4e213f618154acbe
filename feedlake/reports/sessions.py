"""Player sessions derived from login and logout events, and hourly concurrency."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.functions.epoch import DAY, HOUR, floor_div
from feedlake.functions.events import is_event_type, is_valid_id
from feedlake.operators.ordered import next_non_null, running_sum, scan_in_order
from feedlake.operators.ranges import explode_range


def build_login_sessions(archive: DataFrame) -> DataFrame:
    """Return one session per login, with `ending` set to 'logout', 'relogin' or 'open'."""
    epoch_second = F.col("timestamp").cast("bigint").alias("second")
    session_events = (
        archive.filter(is_event_type("Login", "Logout") & is_valid_id("character_id"))
        .groupBy("character_id", epoch_second, is_event_type("Login").alias("is_login"))
        .agg(F.min("world_id").alias("world_id"))
        # Half-second ticks break ties, sorting a logout before a login in the same second.
        .withColumn("tick", F.col("second") * 2 + F.col("is_login").cast("int"))
    )
    lead_cols = {
        "next_is_login": next_non_null("is_login"),
        "next_second": next_non_null("second"),
    }
    next_is_logout = ~F.col("next_is_login")
    logout_ts = F.when(next_is_logout, F.col("next_second"))
    return (
        scan_in_order(session_events, ["character_id"], "tick", 2 * DAY, **lead_cols)
        .filter("is_login")
        .select(
            "character_id",
            F.col("second").alias("login_ts"),
            "world_id",
            F.when(next_is_logout, "logout")
            .when(~next_is_logout, "relogin")
            .otherwise("open")
            .alias("ending"),
            logout_ts.alias("logout_ts"),
            (logout_ts - F.col("second")).alias("seconds"),
        )
    )


def hourly_concurrency(sessions: DataFrame) -> DataFrame:
    """Compute peak concurrent players and total play time per world and hour.

    Takes the output of `build_login_sessions` and converts it to net player count deltas per
    second. Their running sum gives intervals of constant concurrency. Only those intervals are
    exploded into hours, so long sessions cost no more than short ones.
    """
    deltas = (
        sessions.filter("ending = 'logout'")
        .selectExpr(
            "world_id", "stack(2, login_ts, 1, logout_ts, -1) AS (since, change)"
        )
        .groupBy("world_id", "since")
        .agg(F.sum("change").alias("change"))
    )
    intervals = scan_in_order(
        deltas,
        ["world_id"],
        "since",
        online=running_sum("change"),
        until=next_non_null("since"),
    ).filter("online > 0")
    hour_start = F.col("hour") * HOUR
    start = F.greatest("since", hour_start)
    end = F.least("until", hour_start + HOUR)
    return (
        explode_range(
            intervals,
            "hour",
            floor_div("since", HOUR),
            floor_div(F.col("until") - 1, HOUR),
        )
        .groupBy("world_id", hour_start.alias("hour_start"))
        .agg(
            F.max("online").alias("peak_online"),
            F.min_by(start, F.struct(-F.col("online"), start)).alias("peak_ts"),
            F.sum(F.col("online") * (end - start)).alias("player_seconds"),
        )
    )
