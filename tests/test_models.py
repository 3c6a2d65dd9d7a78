"""Model operators against exact computations and known outliers, on series made up for these tests."""

import datetime as dt
import itertools

import numpy as np
import pandas as pd
import pytest

from elastica.config import AnomalySettings, ElasticityPriors, ForecastSettings
from elastica.operators import anomaly, draws, elasticity, forecast
from tests.samples import sales

FIRST_DAY = dt.date(2021, 3, 4)
PROFILE = [40.0, 38.0, 45.0, 52.0, 71.0, 64.0, 30.0]  # demand by position in the week


def promotions(series_id, days, level, slope, noise, seed):
    """A shop that moves between four price tags, as a pandas frame."""
    draw = np.random.default_rng(seed)
    price = draw.choice([9.5, 11.0, 12.5, 16.0], days)
    sunny = draw.integers(0, 2, days).astype(bool)
    sold = level + slope * price + 8 * sunny + draw.normal(0, noise, days)
    dates = [FIRST_DAY + dt.timedelta(days=k) for k in range(days)]
    return pd.DataFrame(
        {"series_id": series_id, "date": dates, "price": price, "quantity_sold": sold.round().astype("int64"), "is_sunny": sunny}
    )


def exact_slope(rows, with_weather):
    """Posterior mean and sd of the slope by brute force: 40,000 noise levels from e^-6 to e^14."""
    pr = ElasticityPriors()
    columns = [np.ones(len(rows)), rows.price, *([rows.is_sunny] if with_weather else [])]
    x, y = np.column_stack(columns).astype(float), rows.quantity_sold.to_numpy(float)
    mean = np.array([pr.alpha_mean, pr.beta_mean, pr.gamma_mean][: x.shape[1]])
    inverse = np.diag(np.array([pr.alpha_sd, pr.beta_sd, pr.gamma_sd][: x.shape[1]]) ** -2.0)
    log_sd = np.linspace(-6, 14, 40_000)
    tau = np.exp(-2 * log_sd)[:, None]
    cov = np.linalg.inv(inverse + tau[..., None] * (x.T @ x))
    coef = np.einsum("kij,kj->ki", cov, inverse @ mean + tau * (x.T @ y))
    gram, moment = x.T @ x, x.T @ y
    rss = y @ y - 2 * coef @ moment + np.einsum("ki,ij,kj->k", coef, gram, coef)
    away = np.einsum("ki,ij,kj->k", coef - mean, inverse, coef - mean)
    log_w = -(len(y) - 1) * log_sd + 0.5 * np.linalg.slogdet(cov)[1] - 0.5 * (rss * tau[:, 0] + away) - np.exp(2 * log_sd) / (2 * pr.sigma_scale**2)
    w = np.exp(log_w - log_w.max())
    w /= w.sum()
    slope = w @ coef[:, 1]
    return slope, np.sqrt(w @ (cov[:, 1, 1] + (coef[:, 1] - slope) ** 2))


@pytest.mark.parametrize("with_weather", [False, True])
def test_slopes_equal_a_dense_integration(spark, with_weather):
    """Tiny, usual and very large demand and noise: the posterior must not depend on where the search starts."""
    shops = [("calm", 300, 90, -1.5, 0.4), ("usual", 500, 130, -3, 7), ("noisy", 365, 900, -20, 900), ("large", 700, 8000, -90, 60), ("short", 9, 80, -2, 15)]
    tables = {name: promotions(name, *shape, seed=k) for k, (name, *shape) in enumerate(shops)}
    sales = spark.createDataFrame(pd.concat(tables.values()), "series_id string, date date, price double, quantity_sold long, is_sunny boolean")
    fit = elasticity.elasticity_with_weather if with_weather else elasticity.elasticity_posterior
    found = {r.series_id: r for r in fit(sales).collect()}
    for name, rows in tables.items():
        mean, sd = exact_slope(rows, with_weather)
        assert found[name].elasticity_mean == pytest.approx(mean, rel=0.002), name
        assert found[name].elasticity_std == pytest.approx(sd, rel=0.002), name
    band = elasticity.elasticity_interval(fit(sales), 0.5).where("series_id = 'usual'").first()
    assert band.upper - band.lower == pytest.approx(2 * 0.67449 * found["usual"].elasticity_std, rel=1e-4)


def weeks(days, seed, changes=None, trend=0.0):
    """Demand that follows the weekly profile, with noise of a tenth of the level."""
    draw = np.random.default_rng(seed)
    y = np.resize(PROFILE, days) * draw.normal(1, 0.1, days) + trend * np.arange(days)
    for day, value in (changes or {}).items():
        y[day] = value
    dates = [FIRST_DAY + dt.timedelta(days=k) for k in range(days)]
    return pd.DataFrame({"series_id": f"w{seed}", "ds": dates, "y": y})


def as_series(spark, *frames):
    return spark.createDataFrame(pd.concat(frames), "series_id string, ds date, y double")


@pytest.mark.parametrize("method", ["iforest", "knn", "lof"])
def test_a_stock_clearance_stands_out(spark, method):
    clearance = {77: 390.0, 191: 450.0}
    scored = anomaly.detect(as_series(spark, weeks(240, 8, clearance)), method).toPandas().set_index("ds")
    assert len(scored) == 240 and scored.is_anomaly.sum() <= 12
    for day in clearance:
        assert scored.is_anomaly[FIRST_DAY + dt.timedelta(days=day)], day


def test_contamination_is_checked():
    with pytest.raises(ValueError):
        AnomalySettings(contamination=0.6)


@pytest.mark.parametrize("model", ["auto_arima", "auto_ets"])
def test_learned_forecasts_are_no_worse_than_the_last_week(spark, model):
    """Series of 30 days to two years; the mean error stays within 1.2 times that of seasonal naive."""
    lengths = [37, 44, 60, 95, 150, 240, 365, 500, 737]
    whole = [weeks(days, seed, trend=0.02 * (seed % 3)) for seed, days in enumerate(lengths)]
    train = as_series(spark, *[w.iloc[:-7] for w in whole])
    test = as_series(spark, *[w.iloc[-7:] for w in whole])
    learned = forecast.demand_forecast(train, [model]).cache()
    assert learned.where("not (lower_bound <= forecast and forecast <= upper_bound)").count() == 0
    error = forecast.forecast_accuracy(test, learned).toPandas()
    naive = forecast.forecast_accuracy(test, forecast.seasonal_naive(train)).toPandas()
    assert (error.n_matched == 7).all() and len(error) == len(lengths)
    assert error.mae.mean() <= 1.2 * naive.mae.mean()


def test_a_failing_forecaster_fails_its_series_only(spark):
    def forecaster(history, horizon):
        if len(history) == 40:
            return [1.0]
        if len(history) == 50:
            return [float("nan")] * horizon
        if len(history) == 60:
            raise RuntimeError("no stock")
        return list(range(horizon))

    series = as_series(spark, *[weeks(days, days) for days in (40, 50, 60, 70)])
    tried = forecast.attempt_forecasts(series, forecaster, "mine", ForecastSettings(horizon=3)).cache()
    rows = forecast.forecast_rows(tried).orderBy("step").collect()
    assert [(r.series_id, r.step, r.forecast, r.model) for r in rows] == [("w70", k + 1, float(k), "mine") for k in range(3)]
    assert rows[0].upper_bound == pytest.approx(1.645 * 0.2 * np.std([0, 1, 2]))
    reasons = {r.series_id: r.reason for r in forecast.failed_series(tried).collect()}
    assert set(reasons) == {"w40", "w50", "w60"} and reasons["w60"] == "RuntimeError: no stock"


def test_held_out_days_without_a_forecast_are_reported(spark):
    held_out = as_series(spark, weeks(10, 1))
    late = forecast.seasonal_naive(as_series(spark, weeks(60, 1)))
    row = forecast.forecast_accuracy(held_out, late).first()
    assert row.n_matched == 0 and row.mae is None


def _draws(spark, shift=0.0, seed=0):
    rng = np.random.default_rng(seed)
    rows = []
    for chain in range(4):
        values = rng.normal(-2.0 + (shift if chain == 3 else 0.0), 0.25, 500)
        rows += [("s1", "beta", chain, d, float(v)) for d, v in enumerate(values)]
    return spark.createDataFrame(rows, "series_id string, param string, chain int, draw int, value double")


def test_draw_diagnostics(spark):
    good = draws.draws_diagnostics(_draws(spark)).first()
    assert good.rhat < 1.01 and good.ess > 1000
    bad = draws.draws_diagnostics(_draws(spark, shift=1.0)).first()
    assert bad.rhat > 1.1
    hdi = draws.draws_hdi(_draws(spark)).first()
    assert hdi.hdi_lower < -2.0 < hdi.hdi_upper
    assert hdi.hdi_upper - hdi.hdi_lower == pytest.approx(2 * 1.96 * 0.25, rel=0.1)


def test_model_comparison_ranks_every_model(spark):
    two = as_series(spark, weeks(400, 3), weeks(300, 4))
    got = forecast.model_comparison(two).toPandas()
    assert len(got) == 6
    for _, g in got.groupby("series_id"):
        assert sorted(g.model) == ["auto_arima", "auto_ets", "seasonal_naive"]
        assert g.is_best.sum() == 1
        g = g.sort_values("rank")
        assert list(g["rank"]) == [1, 2, 3]
        assert g.mae.is_monotonic_increasing
        assert (g.n_matched == 7).all()


def test_forest_scores_do_not_depend_on_the_trees_scored_together(monkeypatch):
    from elastica.kernels import iforest

    points = np.random.default_rng(3).normal(size=(90, 4))
    forest = iforest.fit_forest(points, 7)
    together = iforest.forest_scores(forest, points)
    monkeypatch.setattr(iforest, "_CACHED", 700)
    assert np.array_equal(iforest.forest_scores(forest, points), together)


def test_series_are_held_whole_across_batches():
    rows = pd.DataFrame({"series_id": list("aaabbcdddd"), "ds": range(10), "y": range(10)})
    for size in (1, 2, 3, 10):
        found = list(forecast._whole_series((rows[at : at + size] for at in range(0, 10, size)), 2))
        assert [[(name, list(part.y)) for name, part in held] for held in found] == [[("a", [0, 1, 2]), ("b", [3, 4])], [("c", [5]), ("d", [6, 7, 8, 9])]]


def test_features_that_vary_within_a_node():
    from elastica.kernels.iforest import _varies

    points = np.random.default_rng(5).integers(0, 2, (60, 4)).astype(float)
    rows, counts = np.random.default_rng(6).permutation(60), np.array([1, 2, 3, 4, 50])
    starts = np.cumsum(counts) - counts
    expected = [np.ptp(points[rows[start : start + count]], axis=0) > 0 for start, count in zip(starts, counts)]
    assert np.array_equal(_varies(np.ascontiguousarray(points.T), rows, starts, counts), expected)


def test_slopes_of_many_series_are_integrated_together():
    from elastica.config import ElasticityPriors
    from elastica.operators.elasticity import _integrated

    sums = {"n": 10.0, "s_p": 120.0, "s_pp": 1460.0, "s_y": 900.0, "s_py": 10700.0, "s_yy": 82000.0, "_low": 0.5, "_high": 4.0}
    one = _integrated({name: np.array([[value]]) for name, value in sums.items()}, ElasticityPriors(), False)[0]
    many = _integrated({name: np.full((500, 1), value) for name, value in sums.items()}, ElasticityPriors(), False)[0]
    assert all(np.allclose(many[name], one[name]) and len(many[name]) == 500 for name in one)


def test_more_partitions_for_larger_tables(spark, scratch, monkeypatch):
    from elastica import session

    spark.range(1000).selectExpr("cast(id as string) as series_id").write.parquet(f"{scratch}/table")
    table = spark.read.parquet(f"{scratch}/table")
    few = session.spread_by_series(table).rdd.getNumPartitions()
    monkeypatch.setattr(session, "PARTITION_BYTES", 50)
    assert session.spread_by_series(table).rdd.getNumPartitions() > few
    assert session.spread_if_large(table, "series_id").rdd.getNumPartitions() > few
