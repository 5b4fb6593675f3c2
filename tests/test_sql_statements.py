"""Jobs whose result SQL can state, compared with DuckDB over the same tables."""

import pytest

from marketlake.plans import risk
from tests.compare import diff, duckdb_rows


def test_empty_days_dropped_when_asked(spark, sf01):
    from marketlake.operators import risk as R
    from marketlake.sources import tables

    clean = R.clean_prices(tables.read_table(spark, sf01, "daily_prices"))
    holdings = R.clean_holdings(tables.read_table(spark, sf01, "portfolio_weights"))
    with_zero = R.daily_portfolio_pct(clean, holdings)
    without = R.daily_portfolio_pct(clean, holdings, empty_day_as_zero=False)
    first_days = with_zero.groupBy("portfolio_id").agg({"dt": "min"}).count()
    assert with_zero.count() - without.count() >= first_days


def test_to_wide(spark, sf01):
    from marketlake.operators import risk as R
    from marketlake.sources import tables

    clean = R.clean_prices(tables.read_table(spark, sf01, "daily_prices"))
    symbols = sorted(r.symbol for r in clean.select("symbol").distinct().collect())[:3]
    wide = R.to_wide(clean, "adj_close", symbols)
    assert wide.columns == ["dt", *symbols]
    assert wide.count() == clean.where(clean.symbol.isin(symbols)).select("dt").distinct().count()


def test_contributions_add_up_to_var(spark, sf01):
    var = {r.portfolio_id: r.var_1d_pct for r in risk.portfolio_var(spark, sf01).collect()}
    sums = {}
    for r in risk.portfolio_var_contributions(spark, sf01).collect():
        sums[r.portfolio_id] = sums.get(r.portfolio_id, 0.0) + r.contribution_1d_pct
    assert sums.keys() == var.keys()
    assert all(abs(sums[p] - var[p]) < 1e-9 for p in var)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approximate_var_within_rank_error(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    daily = {}
    for r in risk.portfolio_returns(spark, base).collect():
        daily.setdefault(r.portfolio_id, []).append(r.pct)
    rows = risk.var_approx(spark, base).collect()
    assert {r.portfolio_id for r in rows} == set(daily)
    for r in rows:
        values = sorted(daily[r.portfolio_id])
        n = len(values)
        assert r.n_obs == n
        ranks = [i + 1 for i, v in enumerate(values) if v == r.var_1d_pct]
        assert any(abs(k - 0.05 * n) <= 0.01 * n + 1 for k in ranks)
        assert abs(r.var_10d_pct - r.var_1d_pct * 10 ** 0.5) < 1e-9


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_drawdown_periods_by_sequential_scan(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    series = {}
    for r in risk.portfolio_returns(spark, base).collect():
        series.setdefault(r.portfolio_id, []).append((r.dt, r.pct))
    expected = set()
    for p, days in series.items():
        days.sort()
        wealth, peak, peak_dt, trough = 1.0, 1.0, None, None
        for dt, pct in days:
            wealth *= 1 + pct / 100
            if wealth >= peak * (1 - 1e-12):
                if trough is not None:
                    expected.add((p, peak_dt, trough[1], dt, round(100 * (trough[0] / peak - 1), 6)))
                peak, peak_dt, trough = max(peak, wealth), dt, None
            elif trough is None or wealth < trough[0]:
                trough = (wealth, dt)
        if trough is not None:
            expected.add((p, peak_dt, trough[1], None, round(100 * (trough[0] / peak - 1), 6)))
    got = {(r.portfolio_id, r.peak_dt, r.trough_dt, r.recovery_dt, round(r.depth_pct, 6))
           for r in risk.drawdown_periods(spark, base).collect()}
    assert got == expected
    deepest = {}
    for p, *_, depth in got:
        deepest[p] = min(deepest.get(p, 0.0), depth)
    metrics = {r.portfolio_id: r.max_drawdown_pct for r in risk.portfolio_risk_metrics(spark, base).collect()}
    assert all(abs(deepest.get(p, 0.0) - round(v, 6)) < 1e-6 for p, v in metrics.items())


def test_clean_prices_continue_to_the_price_table(spark, sf01, tmp_path):
    from marketlake.sources import tables

    table = str(tmp_path / "prices")
    flagged = risk.price_validation(spark, sf01, price_table=table)
    stored = tables.read_merge_table(spark, table)
    bad = {(r.symbol, r.dt, r.fetched_at) for r in flagged.collect()}
    rows = stored.collect()
    assert rows and all((r.symbol, r.dt, r.fetched_at) not in bad for r in rows)
    expected = duckdb_rows(sf01, """
        SELECT symbol, dt, max(fetched_at) FROM daily_prices
        WHERE adj_close IS NOT NULL AND NOT isnan(adj_close) AND adj_close > 0 AND high >= low
        GROUP BY symbol, dt""")
    assert not diff([(r.symbol, r.dt, r.fetched_at) for r in rows], expected)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_var_backtest_by_brute_force(spark, data_dir, folder):
    import numpy as np

    base = f"{data_dir}/{folder}"
    series = {}
    for r in risk.portfolio_returns(spark, base).collect():
        series.setdefault(r.portfolio_id, []).append((r.dt, r.pct))
    expected = {}
    for p, days in series.items():
        x = [pct for _, pct in sorted(days)]
        tested = exceptions = 0
        for t in range(250, len(x)):
            var = np.percentile(x[t - 250:t], 5, method="linear")
            tested += 1
            exceptions += x[t] < var
        if tested:
            expected[p] = (tested, exceptions)
    got = {r.portfolio_id: (r.days_tested, r.exceptions) for r in risk.var_backtest(spark, base).collect()}
    assert got == expected


def test_stressed_var_is_the_worst_rolling_var(spark, sf01):
    rolling = {}
    for r in risk.rolling_var(spark, sf01).collect():
        rolling.setdefault(r.portfolio_id, []).append((r.dt, r.var_1d_pct))
    got = {r.portfolio_id: r for r in risk.stressed_var(spark, sf01).collect()}
    assert set(got) == set(rolling)
    for p, values in rolling.items():
        worst = min(values, key=lambda x: (x[1], x[0]))
        assert (got[p].stressed_dt, got[p].stressed_var_1d_pct) == worst
        assert got[p].current_var_1d_pct == max(values)[1]
        assert abs(got[p].stressed_var_10d_pct - worst[1] * 10 ** 0.5) < 1e-9


def test_forecast_scores_by_hand(spark):
    from marketlake.operators import risk as R

    # Windows of two values: day 3 is forecast from -1 and 1, day 4 from 1 and -3.
    daily = spark.createDataFrame(
        [(1, "2024-01-01", -1.0), (1, "2024-01-02", 1.0), (1, "2024-01-03", -3.0), (1, "2024-01-04", 0.0), (2, "2024-01-01", 5.0)],
        "portfolio_id long, day string, pct double").selectExpr("portfolio_id", "to_date(day) AS dt", "pct")
    got = {r.model: r for r in R.compare_forecasts(R.var_forecasts(daily, window=2)).collect()}
    assert {(r.portfolio_id, r.days, r.exceptions) for r in got.values()} == {(1, 2, 1)}
    # Percentiles -0.9 and -2.8: losses 0.95 * 2.1 and 0.05 * 2.8.
    assert abs(got["historical"].mean_loss - (0.95 * 2.1 + 0.05 * 2.8) / 2) < 1e-12
    z, root = 1.6448536269514722, 2 ** 0.5
    assert abs(got["normal"].mean_loss - (0.95 * (3 - z * root) + 0.05 * (1 + z * 2 * root)) / 2) < 1e-12
    # Variances 1 and 0.94 + 0.06 * 9.
    assert abs(got["ewma"].mean_loss - (0.95 * (3 - z) + 0.05 * z * 1.48 ** 0.5) / 2) < 1e-12
