"""Machine learning queries. Predictive models are evaluated on the archive's last week."""

from pyspark.sql import DataFrame, SparkSession

from feedlake.models.anomalies import score_log_hours
from feedlake.models.cheating import rank_suspects
from feedlake.models.churn import predict_churn
from feedlake.models.play_styles import cluster_play_styles
from feedlake.models.volume import forecast_volume
from feedlake.models.weapons import recommend_weapons
from feedlake.plans.inputs import read_archive, read_log


def play_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each character's action distribution and play style cluster."""
    return cluster_play_styles(read_archive(spark, data_dir))


def churn_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the churn probability and actual outcome for each recently active character."""
    return predict_churn(read_archive(spark, data_dir))


def volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one week of forecast and actual hourly event counts for each expected world."""
    return forecast_volume(read_archive(spark, data_dir))


def weapon_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five new weapons for each character and flag the ones it later used."""
    return recommend_weapons(read_archive(spark, data_dir))


def feed_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each logger and the merged log against the archive baseline, per world and hour."""
    return score_log_hours(read_log(spark, data_dir), read_archive(spark, data_dir))


def cheat_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank characters with anomalous aim, pace or playtime, most suspicious first."""
    return rank_suspects(read_archive(spark, data_dir))
