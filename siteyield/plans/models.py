"""Query plans that fit the models to the warehouse tables."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from siteyield.models import alert_risk, effects, forecast, segments
from siteyield.models.expected_revenue import expected_revenue
from siteyield.operators.filters import in_date_range
from siteyield.operators.snapshots import compute_daily_revenue
from siteyield.operators.volume import aggregate_site_requests
from siteyield.plans.defaults import TRAINING_CUTOFF
from siteyield.sources.schemas import REQUESTS
from siteyield.sources.warehouse import ParquetWarehouse


def _load_site_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregate_site_requests(ParquetWarehouse(spark, data_dir).read(REQUESTS))


def site_and_day_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each site's daily requests with the values fitted from site and day effects."""
    return effects.fit_site_and_day_effects(_load_site_requests(spark, data_dir))


def site_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sites into three segments by their weekly request pattern."""
    return segments.cluster_sites(_load_site_requests(spark, data_dir))


def request_forecast(
    spark: SparkSession, data_dir: str, known_until: date = TRAINING_CUTOFF
) -> DataFrame:
    """Return forecast and actual requests per site for the week after ``known_until``."""
    return forecast.request_forecast(_load_site_requests(spark, data_dir), known_until)


def expected_revenue_model(
    spark: SparkSession, data_dir: str, known_until: date = TRAINING_CUTOFF
) -> DataFrame:
    """Return expected and actual revenue per site for the days after ``known_until``."""
    revenue_df = compute_daily_revenue(ParquetWarehouse(spark, data_dir).revenue())
    return expected_revenue(
        revenue_df, _load_site_requests(spark, data_dir), known_until
    )


def next_day_alert_risk(
    spark: SparkSession, data_dir: str, known_until: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict next-day alert risk for sites with spend, for the week starting ``known_until``."""
    warehouse = ParquetWarehouse(spark, data_dir)
    risk_df = alert_risk.predict_next_day_alert_risk(
        warehouse.costs(), warehouse.revenue(), known_until
    )
    return in_date_range(risk_df, known_until, known_until + timedelta(days=6))
