"""Reports on outfits, facilities and contests."""

from pyspark.sql import DataFrame, SparkSession

from feedlake.plans.inputs import read_archive
from feedlake.plans.sql_parts import KILLS_CTE, total
from feedlake.reports import territory


def _consecutive_runs_sql(kind: str, keys: str, value: str, condition: str) -> str:
    return f"""(
        SELECT {keys}, value, min(moment) AS since, max(moment) AS last_seen, count(*) AS n,
               lead(min(moment)) OVER (PARTITION BY {keys} ORDER BY min(moment)) AS until
        FROM (
            SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY moment)
                    - row_number() OVER (PARTITION BY {keys}, value ORDER BY moment) AS island
            FROM (
                SELECT {keys}, timestamp::BIGINT AS moment, max({value}) AS value
                FROM event_archive
                WHERE event_name = '{kind}' AND {value} IS NOT NULL AND {condition} GROUP BY ALL
            )
        )
        GROUP BY {keys}, value, island
    )"""


def outfit_membership_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each character's outfit memberships with their validity intervals (SCD Type 2)."""
    return territory.outfit_memberships(read_archive(spark, data_dir))


OUTFIT_MEMBERSHIP_HISTORY_SQL = f"""
    SELECT character_id, since AS valid_from, value AS outfit_id, last_seen, until AS valid_to,
           n AS n_sightings
    FROM {_consecutive_runs_sql("FacilityCredit", "character_id", "outfit_id", "character_id <> 0")}
"""


def facility_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ownership history of each facility."""
    return territory.facility_owners(read_archive(spark, data_dir))


_FACILITY = "world_id, zone_id, facility_id"
_IS_FACILITY = (
    "world_id IS NOT NULL AND zone_id IS NOT NULL AND facility_id IS NOT NULL"
)

FACILITY_OWNERSHIP_SQL = f"""
    SELECT {_FACILITY}, since AS held_from, value AS faction_id, until AS held_to,
           n - 1 AS n_defences
    FROM {_consecutive_runs_sql("FacilityChange", _FACILITY, "new_faction_id", _IS_FACILITY)}
"""


def capture_participants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the characters and outfits that took part in each facility capture."""
    return territory.count_capture_participants(read_archive(spark, data_dir))


CAPTURE_PARTICIPANTS_SQL = f"""
    SELECT c.*, count(DISTINCT character_id) AS n_characters,
           count(DISTINCT nullif(outfit_id, 0)) AS n_outfits
    FROM (
        SELECT DISTINCT {_FACILITY}, timestamp, new_faction_id FROM event_archive
        WHERE event_name = 'FacilityChange' AND old_faction_id <> new_faction_id AND {_IS_FACILITY}
    ) c
    LEFT JOIN (FROM event_archive WHERE event_name = 'FacilityCredit' AND character_id <> 0) e
      ON e.world_id = c.world_id AND e.zone_id = c.zone_id AND e.facility_id = c.facility_id
     AND e.timestamp::BIGINT - c.timestamp BETWEEN 0 AND 5
    GROUP BY ALL
"""


def contest_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start time, end time, status and winner of each contest."""
    return territory.contest_results(read_archive(spark, data_dir))


_STATES = """states AS (
    SELECT *, timestamp::BIGINT AS moment, metagame_event_state_name AS state FROM event_archive
    WHERE event_name = 'Metagame' AND world_id IS NOT NULL AND instance_id IS NOT NULL
)"""

CONTEST_OUTCOMES_SQL = f"""
    WITH {_STATES},
    contests AS (
        SELECT world_id, instance_id, min(moment) FILTER (state = 'started') AS start_ts,
               max(moment) FILTER (state = 'ended') AS ended,
               max(moment) FILTER (state = 'canceled') AS canceled
        FROM states GROUP BY world_id, instance_id
    ),
    shares AS (
        SELECT world_id, instance_id, moment AS ended,
               max(faction_vs) FILTER (NOT isnan(faction_vs)) AS vs,
               max(faction_nc) FILTER (NOT isnan(faction_nc)) AS nc,
               max(faction_tr) FILTER (NOT isnan(faction_tr)) AS tr
        FROM states WHERE state = 'ended' GROUP BY world_id, instance_id, moment
    )
    SELECT world_id, instance_id, start_ts, coalesce(ended, canceled) AS end_ts,
           if(ended IS NOT NULL, 'ended', if(canceled IS NOT NULL, 'canceled', 'open')) AS status,
           CASE WHEN vs IS NULL OR nc IS NULL OR tr IS NULL THEN NULL
                WHEN vs > nc AND vs > tr THEN 'vs'
                WHEN nc > vs AND nc > tr THEN 'nc'
                WHEN tr > vs AND tr > nc THEN 'tr'
                ELSE 'draw' END AS winner
    FROM contests LEFT JOIN shares USING (world_id, instance_id, ended)
"""


def contest_combat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the kills during each contest, by faction."""
    return territory.contest_kills(read_archive(spark, data_dir))


CONTEST_COMBAT_SQL = f"""
    WITH {KILLS_CTE}, {_STATES},
    contests AS (
        SELECT world_id, zone_id, instance_id, min(moment) FILTER (state = 'started') AS start_ts,
               max(moment) FILTER (state = 'ended') AS end_ts
        FROM states WHERE zone_id IS NOT NULL GROUP BY world_id, zone_id, instance_id
        HAVING start_ts IS NOT NULL AND end_ts IS NOT NULL
    )
    SELECT c.*, {total("_repeated")} AS n_kills,
           {total("_repeated", "attacker_loadout_id BETWEEN 1 AND 6")} AS kills_vs,
           {total("_repeated", "attacker_loadout_id BETWEEN 7 AND 12")} AS kills_nc,
           {total("_repeated", "attacker_loadout_id BETWEEN 13 AND 18")} AS kills_tr,
           count(DISTINCT killer_id) AS n_killers
    FROM contests c LEFT JOIN kills k
      ON k.world_id = c.world_id AND k.zone_id = c.zone_id
     AND kill_ts >= start_ts AND kill_ts < end_ts
    GROUP BY c.world_id, c.zone_id, c.instance_id, start_ts, end_ts
"""
