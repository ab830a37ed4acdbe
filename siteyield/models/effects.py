"""Decompose request volume into per-site effects and market-wide day effects.

Expected requests are the product of a site level and a day factor, fitted so that expected and
observed totals match for every site and every day. The site levels have a closed form given the
day factors, so only the factors are fitted. Newton's method converges in a few passes, whereas
iterative proportional fitting can take thousands if a large site is present on few days.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from siteyield.operators.filters import drop_unattributed_site
from siteyield.session import materialize, create_small_df

# Newton's method converges quadratically, so a step this small leaves an error of about 1e-10.
_STEP_TOLERANCE = 1e-5
_FLOAT_TOLERANCE = 1e-14
_MAX_PASSES = 200


def fit_site_and_day_effects(site_requests: DataFrame) -> DataFrame:
    """Add ``expected_requests`` and ``request_index`` (observed / expected) to each site-day.

    Takes the output of ``aggregate_site_requests``. The amount of data collected and broadcast
    depends only on the number of calendar days.
    """
    spark = site_requests.sparkSession
    site_days = materialize(drop_unattributed_site(site_requests))
    day_totals = sorted(
        site_days.groupBy("report_date").agg(F.sum("total_requests")).collect()
    )
    calendar = create_small_df(
        spark,
        ((day, n) for n, (day, _) in enumerate(day_totals)),
        "report_date date, day_no int",
    )
    indexed = site_days.join(F.broadcast(calendar), "report_date")
    # Sites present on the same set of days can be aggregated without changing the fitted factors.
    day_patterns = (
        indexed.groupBy("site_id")
        .agg(
            F.sort_array(F.collect_list("day_no")).alias("days"),
            F.sum("total_requests").alias("requests"),
        )
        .groupBy("days")
        .agg(F.sum("requests").cast("double").alias("requests"))
    )
    factors = _fit_day_factors(
        day_patterns, np.array([total for _, total in day_totals], dtype=float)
    )

    site_window = Window.partitionBy("site_id")
    factor = F.get(F.lit(factors), "day_no")
    expected = F.sum("total_requests").over(site_window) * (
        factor / F.sum(factor).over(site_window)
    )
    return indexed.select(
        *site_requests.columns, expected.alias("expected_requests")
    ).withColumn("request_index", F.col("total_requests") / F.col("expected_requests"))


def _fit_day_factors(day_patterns: DataFrame, day_totals: np.ndarray) -> np.ndarray:
    log_factors = np.log(day_totals)
    if len(day_totals) < 2:
        return np.ones_like(day_totals)
    day_patterns = materialize(day_patterns)
    for _ in range(_MAX_PASSES):
        coupling = _day_coupling_matrix(day_patterns, np.exp(log_factors))
        residuals = day_totals - coupling.sum(axis=1)
        if np.all(np.abs(residuals) <= _FLOAT_TOLERANCE * day_totals):
            return np.exp(log_factors)
        step = _newton_step(coupling, residuals)
        step_size = np.ptp(step)
        if step_size < _STEP_TOLERANCE:
            return np.exp(log_factors + step)
        # This damping guarantees that every step improves the fit.
        log_factors += step * np.log1p(step_size) / step_size
    raise RuntimeError(f"the day factors did not settle in {_MAX_PASSES} passes")


def _day_coupling_matrix(day_patterns: DataFrame, factors: np.ndarray) -> np.ndarray:
    """Compute the day-by-day matrix of ``requests * share[i] * share[j]``, summed over sites.

    ``share[i]`` is the fraction of a site's requests expected on day ``i``, so each row sums to
    that day's expected requests.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = np.zeros((len(factors), len(factors)))
        for batch in batches:
            days = batch["days"]
            row_idx = np.repeat(np.arange(batch.num_rows), days.value_lengths())
            day_idx = days.flatten().to_numpy()
            shares = np.zeros((batch.num_rows, len(factors)))
            shares[row_idx, day_idx] = factors[day_idx]
            shares /= shares.sum(axis=1, keepdims=True)
            partial_sum += (shares.T * batch["requests"].to_numpy()) @ shares
        i, j = np.nonzero(partial_sum)
        yield pa.record_batch({"one": i, "other": j, "weight": partial_sum[i, j]})

    entries = (
        day_patterns.mapInArrow(
            sum_partition, "one bigint, other bigint, weight double"
        )
        .groupBy("one", "other")
        .agg(F.sum("weight").alias("weight"))
        .toArrow()
    )
    coupling = np.zeros((len(factors), len(factors)))
    coupling[entries["one"].to_numpy(), entries["other"].to_numpy()] = entries[
        "weight"
    ].to_numpy()
    return coupling


def _newton_step(coupling: np.ndarray, residuals: np.ndarray) -> np.ndarray:
    """Compute the Newton update to the log factors from the per-day residuals."""
    off_diagonal = coupling - np.diag(np.diag(coupling))
    row_sums = off_diagonal.sum(axis=1)
    hessian = np.diag(row_sums) - off_diagonal
    # Diagonal preconditioning puts high- and low-volume days on the same scale. Only ratios of
    # factors matter, so the system is singular and least squares picks one of its solutions.
    scale = np.divide(
        1, np.sqrt(row_sums), out=np.zeros_like(row_sums), where=row_sums > 0
    )
    scaled_hessian = hessian * np.outer(scale, scale)
    return scale * np.linalg.lstsq(scaled_hessian, scale * residuals, rcond=1e-13)[0]
