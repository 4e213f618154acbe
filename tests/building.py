"""Helpers for building small test tables from rows that specify only the relevant columns."""

import json
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from feedlake.sources.tables import TABLE_SCHEMAS

DAY = date(2024, 3, 10)
MIDNIGHT = 1_710_028_800

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "float": pa.float32(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def day(offset: int) -> date:
    return DAY + timedelta(days=offset)


def utc_datetime(epoch_seconds: float) -> datetime:
    """Convert epoch seconds to a naive UTC datetime."""
    return datetime(1970, 1, 1) + timedelta(seconds=epoch_seconds)


def logged(source: str, at: int, batch: int = 1, **event) -> dict:
    """Build a log row written by `source` at the epoch second `at`."""
    logged_at = utc_datetime(at)
    partition_values = {"log_date": logged_at.date(), "log_hour": logged_at.hour}
    return {**event, **partition_values, "log_source": source, "log_batch_id": batch}


def make_archive_row(timestamp: int, repeated: int = 1, **event) -> dict:
    return {
        **event,
        "timestamp": timestamp,
        "_repeated": repeated,
        "date": utc_datetime(timestamp).date(),
    }


def make_kill_row(
    timestamp: int, attacker_id: int, victim_id: int, repeated: int = 1, **event
) -> dict:
    kill_fields = {
        "event_name": "Death",
        "attacker_character_id": attacker_id,
        "character_id": victim_id,
    }
    return make_archive_row(timestamp, repeated, **kill_fields, **event)


def make_event_json(**payload) -> str:
    string_payload = {name: str(value) for name, value in payload.items()}
    return json.dumps(
        {"payload": string_payload, "service": "event", "type": "serviceMessage"}
    )


HEARTBEAT = json.dumps({"service": "event", "type": "heartbeat"})


def arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    columns = (column.split() for column in TABLE_SCHEMAS[table_name].split(", "))
    schema = pa.schema((column, _ARROW_TYPES[sql_type]) for column, sql_type in columns)
    return pa.Table.from_pylist(rows, schema)


def make_dataframe(spark, table_name: str, rows: list[dict]):
    """Create a DataFrame from `rows` using the schema of `table_name`."""
    return spark.createDataFrame(
        arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def write_stream_file(source_dir, table_name: str, rows: list[dict] | pa.Table) -> None:
    """Add a Parquet file of `table_name` rows to a streaming source directory."""
    source_path = Path(str(source_dir))
    source_path.mkdir(parents=True, exist_ok=True)
    table = rows if isinstance(rows, pa.Table) else arrow_table(table_name, rows)
    pq.write_table(table, source_path / f"{len(list(source_path.iterdir()))}.parquet")


def write_tables(data_dir, **tables: list[dict]) -> str:
    """Write every table to `data_dir`; omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def data_files(table_dir) -> dict[str, int]:
    """Map each data file visible to table readers to its modification time."""
    root = Path(str(table_dir))
    return {
        str(path.relative_to(root)): path.stat().st_mtime_ns
        for path in root.rglob("part-*")
        if not any(part.startswith(("_", ".")) for part in path.relative_to(root).parts)
    }
