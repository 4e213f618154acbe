from pyspark.sql import functions as F

from feedlake import Archive
from feedlake.jobs.exports import sample_characters, export_by_event_type
from feedlake.plans.upkeep import character_sample
from tests.building import DAY, MIDNIGHT, make_archive_row, make_dataframe
from tests.comparing import assert_same_rows, sql_rows


def test_exports_narrow_table_per_event_type_with_one_row_per_occurrence(spark, folder):
    rows = [
        make_archive_row(MIDNIGHT, 3, event_name="Login", character_id=7),
        make_archive_row(MIDNIGHT, 1, event_name="login", context=""),
        make_archive_row(MIDNIGHT, 2, faction_nc=float("nan")),
    ]
    assert set(
        export_by_event_type(make_dataframe(spark, "event_archive", rows), folder)
    ) == {"Login", "other"}
    login_df, other_df = (
        spark.read.parquet(f"{folder}/{event_type}")
        for event_type in ("Login", "other")
    )
    assert login_df.columns == ["character_id", "event_name", "timestamp", "date"]
    assert_same_rows(login_df, [(7, "Login", MIDNIGHT, DAY)] * 3)
    assert_same_rows(
        other_df.drop("timestamp", "date"),
        [("", "login", None)] + [(None, None, float("nan"))] * 2,
    )


def test_samples_deterministic_tenth_of_characters_with_full_history(spark, folder):
    first_day = [
        make_archive_row(MIDNIGHT, character_id=10 * n, world_id=n % 2)
        for n in range(2501)
    ]
    first_day.append(make_archive_row(MIDNIGHT))
    both_days = first_day * 2 + [
        make_archive_row(MIDNIGHT + 86400, character_id=10 * n) for n in range(99)
    ]
    sampled_ids = []
    for name, rows in (("early", first_day), ("late", both_days)):
        archive_df, sample = make_dataframe(spark, "event_archive", rows), Archive(
            spark, folder / name
        )
        sample_characters(archive_df, sample)
        sampled_ids.append({row.character_id for row in sample.read().collect()})
        assert_same_rows(
            sample.read(),
            archive_df.filter(F.col("character_id").isin(*sampled_ids[-1])),
        )
    assert sampled_ids[0] == sampled_ids[1] and not sampled_ids[0] & {0, None}
    assert abs(len(sampled_ids[0]) - 250) <= 75


def test_sample_counts_per_character_match_archive(spark, sample_dir):
    counts_sql = (
        "SELECT character_id, count(*), sum(_repeated) FROM event_archive GROUP BY 1"
    )
    sample_counts = set(map(tuple, character_sample(spark, sample_dir).collect()))
    assert sample_counts and sample_counts < set(sql_rows(counts_sql, sample_dir))
