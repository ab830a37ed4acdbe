"""Predict the probability that a site with spend today triggers an alert tomorrow."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteyield.operators.alerts import is_alert, get_spending_days
from siteyield.operators.filters import drop_unattributed_site
from siteyield.operators.series import site_history_window
from siteyield.session import materialize
from siteyield.settings import DEFAULT_RULE, AlertRule
from siteyield.sources.feeds import SITE_DAY_KEY

_HISTORY_DAYS = 28
_MAX_STEPS = 500


def _alerts_at_offset(offset_days: int) -> Column:
    offset_window = site_history_window().rangeBetween(offset_days, offset_days)
    return F.bool_or("alerts_today").over(offset_window).eqNullSafe(True)


def _features() -> Column:
    """Build a site's feature array from the data available at the end of each day.

    Recovering from an alert and entering one are different transitions, so each base feature has
    an interaction term with today's alert state, giving it a separate weight in each case.
    """
    lookback = site_history_window().rangeBetween(1 - _HISTORY_DAYS, 0)
    n_days = F.count("*").over(lookback)
    n_alerts = F.count_if("alerts_today").over(lookback)
    history_days = F.datediff("report_date", F.min("report_date").over(lookback)) + 1
    log_revenue = F.log1p(F.greatest("revenue", F.lit(0.0)))
    base_features = [
        F.log((n_alerts + 1) / (n_days - n_alerts + 1)),
        (n_days + 1) / (history_days + 2),
        _alerts_at_offset(-1).cast("double"),
        log_revenue,
        F.avg(log_revenue).over(lookback),
    ]
    is_alerting = F.col("alerts_today").cast("double")
    no_revenue_rows = F.col("revenue_second").isNull().cast("double")
    return F.array(
        is_alerting,
        no_revenue_rows,
        *base_features,
        *(is_alerting * x for x in base_features),
    )


def predict_next_day_alert_risk(
    costs: DataFrame,
    revenue: DataFrame,
    cutoff_date: date,
    rule: AlertRule = DEFAULT_RULE,
) -> DataFrame:
    """Return the predicted ``risk`` and actual outcome for spending days from ``cutoff_date`` on.

    A logistic regression is trained on the earlier days, whose next-day labels are all known by
    the cutoff. If the training set lacks either class, the prediction falls back to the site's
    current alert state.
    """
    site_days = materialize(
        drop_unattributed_site(
            get_spending_days(costs, revenue, rule), rule.exclude_site_zero
        )
        .withColumn("alerts_today", is_alert(rule))
        .select(
            *SITE_DAY_KEY,
            "alerts_today",
            _alerts_at_offset(1).alias("alerts_next_day"),
            _features().alias("features"),
        )
    ).withColumn("features", array_to_vector(F.col("features")))
    is_train = F.col("report_date") < cutoff_date
    train_df = site_days.filter(is_train).withColumn(
        "label", F.col("alerts_next_day").cast("double")
    )
    scored_df = site_days.filter(~is_train)
    risk = F.col("alerts_today").cast("double")
    if train_df.select("label").distinct().count() == 2:
        model = LogisticRegression(regParam=0.001, maxIter=_MAX_STEPS, tol=1e-4).fit(
            train_df
        )
        if model.summary.totalIterations >= _MAX_STEPS:
            raise RuntimeError(f"the risk model did not settle in {_MAX_STEPS} steps")
        scored_df = model.transform(scored_df)
        risk = vector_to_array(F.col("probability"))[1]
    return scored_df.select(
        *SITE_DAY_KEY, "alerts_today", "alerts_next_day", risk.alias("risk")
    )
