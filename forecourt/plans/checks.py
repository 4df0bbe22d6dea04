"""Jobs that process the drift checks reported by remote deployments."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from forecourt import cars
from forecourt.functions.clock import DAY
from forecourt.operators import checks
from forecourt.sources.catalog import read_table


def drift_check_history(
    spark: SparkSession, data_dir: str, *, now: datetime = cars.NOW, days: int = 30
) -> DataFrame:
    """List each deployment's recent drift checks in order, with their results."""
    return checks.history(read_table(spark, data_dir, "drift_checks"), now - days * DAY)


def drift_check_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute drift check rates by result across deployments, over a five-minute sliding window."""
    return checks.check_rates(read_table(spark, data_dir, "drift_checks"))


def top_drifted_features(
    spark: SparkSession, data_dir: str, *, top: int = 5
) -> DataFrame:
    """Return each deployment's most drifted features, based on their latest test results."""
    return checks.most_drifted(read_table(spark, data_dir, "drift_checks"), top)


def retrain_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each deployment's checks and decide when to retrain, with a 24-hour cooldown."""
    decisions = checks.decide_retraining(read_table(spark, data_dir, "drift_checks"))
    detail_columns = ["drift_score", "failed_tests", "reasons", "severity"]
    return decisions.select("check_id", "deployment_id", *detail_columns, "decision")


def monitoring_alert_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each check's findings into one alert with its messages and severity."""
    decisions = checks.decide_retraining(read_table(spark, data_dir, "drift_checks"))
    return checks.roll_up_alerts(decisions)
