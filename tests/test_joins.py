import pytest

from feedlake.operators.joins import (
    MAX_BROADCAST_BYTES,
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
)
from feedlake.session import setting

LONG_TEXT = f"repeat(string(id), {MAX_BROADCAST_BYTES // 8})"


@pytest.mark.parametrize(
    ("n_rows", "value", "is_broadcast"),
    [
        pytest.param(0, "string(id)", True, id="empty"),
        pytest.param(9, "string(NULL)", True, id="nulls"),
        pytest.param(MAX_BROADCAST_ROWS, "id", True, id="most rows"),
        pytest.param(MAX_BROADCAST_ROWS + 1, "id", False, id="too many rows"),
        pytest.param(8, LONG_TEXT, True, id="most bytes"),
        pytest.param(9, LONG_TEXT, False, id="too many bytes"),
        pytest.param(9, f"array({LONG_TEXT})", False, id="too many nested bytes"),
    ],
)
def test_broadcasts_only_within_row_and_byte_limits(spark, n_rows, value, is_broadcast):
    right_df = spark.range(n_rows).selectExpr("id", f"{value} AS value")
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        joined_df = spark.range(10).join(broadcast_if_small(right_df), "id")
        plan = joined_df._jdf.queryExecution().sparkPlan().toString()
    assert ("BroadcastHashJoin" in plan) == is_broadcast
