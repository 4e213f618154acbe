"""A table of every character's current state, upserted from the raw log.

Each attribute is stored with a version that increases with event time. Merging keeps the highest
version, so late rows can't overwrite newer state and upserts are idempotent and order-independent.

Each trigger only appends its changes. They are compacted into the table once they outnumber its
rows, which keeps write amplification constant regardless of the number of characters.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedlake.functions.events import is_event_type, is_valid_id
from feedlake.sources.files import Location
from feedlake.sources.partitioned import PartitionedTable
from feedlake.streaming.live_table import start_stream

# The table is hash-partitioned by character ID. A partition may contain any number of files.
_NUM_BUCKETS = 16

_ATTRIBUTES = ("world_id", "is_online", "battle_rank")
_STATE_SCHEMA = (
    "character_id bigint, last_seen bigint, world_id int, is_online boolean, battle_rank int,"
    " world_id_version bigint, is_online_version bigint, battle_rank_version bigint, bucket int"
)


def _version(condition: Column, tiebreaker: Column) -> Column:
    """Build a version from the event time and a 32-bit `tiebreaker`; null unless `condition` holds."""
    return F.when(condition, F.shiftleft("last_seen", 32).bitwiseOR(tiebreaker + 2**31))


def _extract_state_updates(log: DataFrame) -> DataFrame:
    is_login = is_event_type("Login")
    versions = {
        "world_id_version": _version(F.lit(True), F.bitwise_not("world_id")),
        "is_online_version": _version(
            is_event_type("Login", "Logout"), is_login.cast("int")
        ),
        "battle_rank_version": _version(is_event_type("RankUp"), F.col("battle_rank")),
    }
    return (
        log.filter(is_valid_id("character_id") & F.isnotnull("timestamp"))
        .withColumns(
            {"last_seen": F.col("timestamp").cast("bigint"), "is_online": is_login}
        )
        .withColumns(
            {**versions, "bucket": F.pmod(F.hash("character_id"), F.lit(_NUM_BUCKETS))}
        )
    )


def _get_latest_state(updates: DataFrame) -> DataFrame:
    return updates.groupBy("bucket", "character_id").agg(
        F.max("last_seen").alias("last_seen"),
        *(F.max_by(name, f"{name}_version").alias(name) for name in _ATTRIBUTES),
        *(F.max(f"{name}_version").alias(f"{name}_version") for name in _ATTRIBUTES),
    )


class OnlineState:
    """A merge-on-read table at `root`: one row per character, plus uncompacted changes."""

    def __init__(self, root: Location):
        self._table = PartitionedTable(
            root, _STATE_SCHEMA, ["bucket"], order=["character_id"]
        )
        self._changes = PartitionedTable(
            root / "_changes", _STATE_SCHEMA, ["micro_batch"]
        )

    def start(
        self, log: DataFrame, checkpoint: Location, interval_seconds: int | None = None
    ) -> StreamingQuery:
        """Upsert a stream of log rows; the table must have no other writer or checkpoint.

        Retrying a micro-batch after a crash produces the same state.
        """
        self._table.recover()
        self._changes.recover()
        rows_until_compaction = (
            self._stored(self._table).count() - self._stored(self._changes).count()
        )

        def upsert(batch_df: DataFrame, micro_batch_id: int) -> None:
            nonlocal rows_until_compaction
            changes = _get_latest_state(_extract_state_updates(batch_df)).withColumn(
                "micro_batch", F.lit(micro_batch_id)
            )
            rows_until_compaction -= self._changes.read(
                self._changes.add(changes, clustered=True)
            ).count()
            if rows_until_compaction < 0:
                self.fold()
                rows_until_compaction = self._stored(self._table).count()

        projected = log.select(
            "character_id", "timestamp", "event_name", "world_id", "battle_rank"
        )
        return start_stream(projected, upsert, checkpoint, interval_seconds)

    def catch_up(self, log: DataFrame, checkpoint: Location) -> DataFrame:
        """Upsert all available input, compact the pending changes and return the state."""
        self.start(log, checkpoint).awaitTermination()
        self.fold()
        return self.read()

    def fold(self) -> None:
        """Compact the pending changes into the table."""
        if pending := self._changes.folders():
            combined = self._stored(self._table).union(self._changes.read(pending))
            self._table.replace(_get_latest_state(combined))
            self._changes.retire(pending)

    def read(self) -> DataFrame:
        """Return each character's last-seen time and latest world, online status and rank."""
        state = self._stored(self._table)
        if pending := self._changes.folders():
            state = _get_latest_state(state.union(self._changes.read(pending)))
        return state.select("character_id", "last_seen", *_ATTRIBUTES)

    @staticmethod
    def _stored(table: PartitionedTable) -> DataFrame:
        return table.read(table.folders())
