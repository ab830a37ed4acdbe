"""Test models and approximations against brute-force results, invariants or a holdout week."""

import json
import random
from datetime import timedelta
from functools import partial
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from siteyield import ParquetWarehouse
from siteyield.models.alert_risk import predict_next_day_alert_risk
from siteyield.models.effects import fit_site_and_day_effects
from siteyield.models.expected_revenue import expected_revenue
from siteyield.models.forecast import request_forecast
from siteyield.operators.graph import connected_components
from siteyield.operators.volume import aggregate_site_requests
from siteyield.plans import (
    alerts,
    alerts_sql,
    models,
    models_sql,
    money,
    money_sql,
    volume,
)
from siteyield.plans.defaults import TRAINING_CUTOFF
from siteyield.plans.volume_sql import REQUEST_DETAIL
from siteyield.session import materialize, run_concurrently, create_small_df
from siteyield.sources.schemas import REQUESTS
from tests.comparing import assert_matches_sql, assert_rows, collect_rows, run_sql
from tests.tables import DAY, DAY_AFTER, DAY_BEFORE

SITE_REQUESTS_SCHEMA = "site_id bigint, report_date date, total_requests bigint"

OPEN_ENDED_QUERIES = [
    models.site_and_day_effects,
    models.site_segments,
    models.request_forecast,
    models.expected_revenue_model,
    models.next_day_alert_risk,
    money.approx_active_counts,
    volume.approx_request_quantiles,
    alerts.alert_message_outbox,
]


@pytest.fixture(params=["sample", "messy", "empty"])
def data_dir(request, folders):
    return folders[request.param]


@pytest.fixture(scope="module")
def results(spark, folders):
    """Run every query on every dataset concurrently and return the results by (query, folder)."""

    def run_query(query, folder):
        return (query, folder), materialize(query(spark, folder))

    cases = product(OPEN_ENDED_QUERIES, folders.values())
    return dict(run_concurrently(spark, (partial(run_query, *case) for case in cases)))


def to_pandas(df):
    return df.toArrow().to_pandas()


def abs_log_error(predicted, actual):
    return (np.log1p(predicted) - np.log1p(actual)).abs()


def assert_effects_fit(effects_pdf):
    """Assert that fitted values match the marginal totals and factor into site and day effects."""
    for margin in ("site_id", "report_date"):
        sums = effects_pdf.groupby(margin)[
            ["expected_requests", "total_requests"]
        ].sum()
        np.testing.assert_allclose(
            sums.expected_requests, sums.total_requests, rtol=1e-8
        )
    log_expected = np.log(
        effects_pdf.pivot(
            index="site_id", columns="report_date", values="expected_requests"
        )
    )
    for day in log_expected:
        log_ratios = log_expected.sub(log_expected[day], axis="index")
        assert (log_ratios.max() - log_ratios.min()).max() < 1e-9


def test_site_and_day_effects(results, data_dir):
    effects_df = results[models.site_and_day_effects, data_dir]
    assert_matches_sql(
        effects_df.select(effects_df.columns[:3]), models_sql.SITE_REQUESTS, data_dir
    )
    assert_effects_fit(to_pandas(effects_df))


def test_effects_fit_sparsely_overlapping_sites_exactly(spark):
    # No two sites share more than one day, so an exact fit exists, but it is hard to converge to.
    rng = random.Random(3)
    rows = [
        (site, DAY + timedelta(days=site + offset), 10 ** rng.randrange(1, 7))
        for site in [*range(1, 13), 20]
        for offset in (0, 1)
    ]
    effects_df = fit_site_and_day_effects(
        create_small_df(spark, [*rows, (99, DAY, 5)], SITE_REQUESTS_SCHEMA)
    )
    np.testing.assert_allclose(to_pandas(effects_df).request_index, 1, rtol=1e-7)


def test_clustering_converges_and_beats_tercile_baseline(results, data_dir):
    segments_pdf = (
        to_pandas(results[models.site_segments, data_dir])
        .set_index("site_id")
        .sort_index()
    )
    weekday_sql = (
        f"SELECT *, isodow(report_date) AS w FROM ({models_sql.SITE_REQUESTS})"
    )
    daily_requests = run_sql(weekday_sql, data_dir)
    medians = (
        daily_requests.to_pandas()
        .groupby(["site_id", "w"])
        .total_requests.median()
        .unstack()
    )
    medians = medians.reindex(columns=range(1, 8)).dropna()
    profiles = medians.div(medians.sum(axis="columns"), axis="index")
    assert list(segments_pdf.index) == list(profiles.index)
    if segments_pdf.empty:
        return

    def compute_centroid_distances(labels):
        return np.linalg.norm(
            profiles - profiles.groupby(labels).transform("mean"), axis=1
        )

    np.testing.assert_allclose(segments_pdf.weekend_share, profiles[6] + profiles[7])
    np.testing.assert_allclose(
        segments_pdf.distance,
        compute_centroid_distances(segments_pdf.segment),
        atol=1e-12,
    )
    centroids = profiles.groupby(segments_pdf.segment).mean().to_numpy()
    min_distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids, axis=2
    ).min(axis=1)
    terciles = (
        (segments_pdf.weekend_share.rank(method="first") - 1) * 3 // len(segments_pdf)
    )
    assert set(segments_pdf.segment) <= {1, 2, 3}
    assert (segments_pdf.distance <= min_distances + 1e-12).mean() >= 0.99
    assert (segments_pdf.distance**2).sum() <= (
        compute_centroid_distances(terciles) ** 2
    ).sum() + 1e-12


def test_forecast_beats_seasonal_naive_baseline(results, data_dir, sample_dir):
    result_df = results[models.request_forecast, data_dir]
    assert_matches_sql(
        result_df.drop("forecast_requests"), models_sql.HELD_OUT_REQUESTS, data_dir
    )
    pdf = to_pandas(result_df)
    assert pdf.forecast_requests.between(0, np.inf, inclusive="left").all()
    if data_dir == sample_dir:
        pdf = pdf.query("actual_requests > 0 and week_before_requests > 0")
        baseline_error = abs_log_error(
            pdf.week_before_requests, pdf.actual_requests
        ).mean()
        assert (
            abs_log_error(pdf.forecast_requests, pdf.actual_requests).mean()
            < 0.9 * baseline_error
        )


def test_forecast_does_not_leak_future_data(spark, messy_dir):
    sites_df = aggregate_site_requests(
        ParquetWarehouse(spark, messy_dir).read(REQUESTS)
    )
    train_df = sites_df.where(F.col("report_date") <= TRAINING_CUTOFF)
    train_only_df = request_forecast(train_df, TRAINING_CUTOFF).drop("actual_requests")
    full_data_df = request_forecast(sites_df, TRAINING_CUTOFF).drop("actual_requests")
    assert not train_only_df.isEmpty()
    assert_rows(full_data_df, collect_rows(train_only_df))


def test_expected_revenue_beats_flat_rate_baseline(results, data_dir, sample_dir):
    daily_sql = models_sql.REQUESTS_AND_REVENUE
    train_filter = f"report_date <= DATE '{TRAINING_CUTOFF}'"
    result_df = results[models.expected_revenue_model, data_dir]
    assert_matches_sql(
        result_df.drop("expected_revenue"),
        f"{daily_sql} AND NOT {train_filter}",
        data_dir,
    )
    pdf = to_pandas(result_df)
    assert pdf.expected_revenue.between(0, np.inf, inclusive="left").all()
    if data_dir == sample_dir:
        train_pdf = run_sql(f"{daily_sql} AND {train_filter}", data_dir).to_pandas()
        baseline = (
            pdf.total_requests
            * train_pdf.revenue.sum()
            / train_pdf.total_requests.sum()
        )
        error = abs_log_error(pdf.expected_revenue, pdf.revenue).median()
        assert error < 0.5 * abs_log_error(baseline, pdf.revenue).median()


def test_expected_revenue_falls_back_to_market_rate_for_new_site(spark):
    rows = [(1, DAY_BEFORE, 2.0), (1, DAY, 2.0), (2, DAY, 8.0), (2, DAY_AFTER, 50.0)]
    rows.append((3, DAY_AFTER, 50.0))
    revenue_df = create_small_df(
        spark, rows, "site_id bigint, report_date date, revenue double"
    )
    sites_df = create_small_df(
        spark, [(site, day, 100) for site, day, _ in rows], SITE_REQUESTS_SCHEMA
    )
    result_df = expected_revenue(revenue_df, sites_df, DAY).select(
        "site_id", "expected_revenue"
    )
    assert_rows(result_df, [(2, 8.0), (3, 2.0)])


def test_alert_risk_beats_persistence_baseline(results, data_dir, sample_dir):
    result_df = results[models.next_day_alert_risk, data_dir]
    assert_matches_sql(result_df.drop("risk"), models_sql.NEXT_DAY_OUTCOMES, data_dir)
    pdf = to_pandas(result_df)
    assert pdf.risk.between(0, 1).all()
    if data_dir == sample_dir:
        baseline_error = (pdf.alerts_today != pdf.alerts_next_day).mean()
        assert ((pdf.risk - pdf.alerts_next_day) ** 2).mean() < 0.9 * baseline_error


def test_raises_when_fit_does_not_converge(spark, sample_dir, monkeypatch):
    monkeypatch.setattr("siteyield.models.segments._MAX_PASSES", 1)
    monkeypatch.setattr("siteyield.models.alert_risk._MAX_STEPS", 2)
    for model in (models.site_segments, models.next_day_alert_risk):
        with pytest.raises(RuntimeError, match="did not settle"):
            model(spark, sample_dir)


def test_alert_risk_does_not_leak_future_data(spark, messy_dir):
    tables = ParquetWarehouse(spark, messy_dir)
    feeds = (tables.costs(), tables.revenue())
    train_filter = F.col("report_date") <= TRAINING_CUTOFF
    train_only_df = predict_next_day_alert_risk(
        *(feed.where(train_filter) for feed in feeds), TRAINING_CUTOFF
    )
    full_data_df = predict_next_day_alert_risk(*feeds, TRAINING_CUTOFF).where(
        train_filter
    )
    risks = [
        to_pandas(df.orderBy("site_id")).risk for df in (train_only_df, full_data_df)
    ]
    assert len(risks[0]) > 0
    np.testing.assert_allclose(*risks, atol=1e-6)


def test_approx_active_counts_are_within_tolerance(results, data_dir):
    exact = {
        row[:3]: row[3:]
        for row in collect_rows(run_sql(money_sql.EXACT_ACTIVE_COUNTS, data_dir))
    }
    actual = {
        row[:3]: row[3:]
        for row in collect_rows(results[money.approx_active_counts, data_dir])
    }
    assert actual == {
        period: pytest.approx(counts, rel=0.03) for period, counts in exact.items()
    }


def test_approx_quantiles_are_within_rank_error(results, data_dir):
    totals = (
        run_sql(REQUEST_DETAIL, data_dir)
        .to_pandas()
        .groupby("report_date")
        .total_requests
    )
    actual = collect_rows(results[volume.approx_request_quantiles, data_dir])
    assert {day: n for day, n, *_ in actual} == totals.size().to_dict()
    for day, n, *quantiles in actual:
        sorted_totals = np.sort(totals.get_group(day))
        for probability, value in zip((0.1, 0.5, 0.9, 0.99), quantiles, strict=True):
            ranks = np.flatnonzero(sorted_totals == value) + 1
            assert np.abs(ranks - probability * n).min() <= 0.001 * n + 1


def test_outbox_has_one_message_per_alert_day(results, data_dir):
    outbox_df = results[alerts.alert_message_outbox, data_dir]
    assert_matches_sql(
        outbox_df.drop("message_json"), alerts_sql.ALERT_MESSAGE_FACTS, data_dir
    )
    for row in outbox_df.collect():
        assert list(json.loads(row.message_json)) == ["content", "username", "embeds"]


def test_connected_components_of_long_chains_stars_and_cycles(spark):
    shuffled = random.Random(5).sample(range(-500, 500), 1_000)
    components = [
        shuffled[:400],
        shuffled[400:700],
        shuffled[700:],
        list(range(1_000, 1_200)),
    ]
    chain, star, cycle, sorted_chain = components
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((max(star), node) for node in star),
        *zip(cycle, cycle[1:] + cycle[:1], strict=True),
        *zip(sorted_chain, sorted_chain[1:], strict=False),
    ]
    result_df = connected_components(
        create_small_df(spark, edges, "a bigint, b bigint")
    )
    assert_rows(
        result_df,
        [
            (node, min(nodes))
            for nodes in components
            for node in nodes
            if node != min(nodes)
        ],
    )
