"""Small hand-computed risk cases, invariances and plan checks."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from marketlake.operators import risk as R

FETCHED = dt.datetime(2025, 1, 2)


def _prices(spark, rows):
    return spark.createDataFrame(
        [(s, d, p, FETCHED) for s, d, p in rows], "symbol STRING, dt DATE, adj_close DOUBLE, fetched_at TIMESTAMP"
    )


def _case(spark):
    # Made-up prices: B lists a day late, A has no price on day 3.
    days = [dt.date(2024, 1, d) for d in range(1, 6)]
    a = [100.0, 110.0, None, 99.0, 108.9]
    b = [None, 50.0, 45.0, 54.0, 43.2]
    rows = [("A", d, p) for d, p in zip(days, a) if p is not None]
    rows += [("B", d, p) for d, p in zip(days, b) if p is not None]
    holdings = spark.createDataFrame([(1, "A", 0.6), (1, "B", 0.4)], "portfolio_id BIGINT, symbol STRING, weight DOUBLE")
    return _prices(spark, rows), holdings


def test_var_with_a_gap_and_a_late_listing(spark):
    prices, holdings = _case(spark)
    daily = R.daily_portfolio_pct(R.clean_prices(prices), holdings)
    pct = [round(r.pct, 9) for r in daily.orderBy("dt").collect()]
    assert pct == [0.0, 6.0, -4.0, 2.0, -2.0]
    var = R.historical_var(daily).first()
    assert var.n_obs == 5
    assert var.var_1d_pct == pytest.approx(-3.6)
    assert var.var_10d_pct == pytest.approx(-11.384200, abs=1e-6)


def test_var_ignores_row_order_and_price_scale(spark):
    prices, holdings = _case(spark)
    base = R.historical_var(R.daily_portfolio_pct(R.clean_prices(prices), holdings)).first()
    scaled = prices.withColumn(
        "adj_close", F.when(F.col("symbol") == "A", F.col("adj_close") * 10).otherwise(F.col("adj_close"))
    )
    shuffled = scaled.orderBy(F.rand(3)).repartition(3)
    other = R.historical_var(R.daily_portfolio_pct(R.clean_prices(shuffled), holdings)).first()
    assert other.var_1d_pct == pytest.approx(base.var_1d_pct)


def test_zero_previous_price_gives_no_return(spark):
    days = [dt.date(2024, 1, d) for d in range(1, 4)]
    prices = _prices(spark, [("A", days[0], 10.0), ("A", days[1], 0.0), ("A", days[2], 5.0)])
    rets = [r.ret for r in R.symbol_returns(R.clean_prices(prices)).orderBy("dt").collect()]
    assert rets == [None, -1.0, None]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


# Expected 1-day and 10-day VaR of prices derived from the shared events table:
# (gaps and unequal weights), (full grid and equal weights).
EVENT_PRICE_VAR = {
    "sf0.001": ((-15.864322, -50.167392), (-14.906680, -47.139061)),
    "sf0.01": ((-40.386449, -127.713165), (-20.870954, -65.999751)),
    "sf0.1": ((-40.706316, -128.724674), (-41.824946, -132.262093)),
}


@pytest.mark.parametrize("scale", sorted(EVENT_PRICE_VAR))
def test_var_of_event_prices(spark, data_dir, scale):
    events = spark.read.parquet(f"{data_dir}/{scale}/events.parquet")
    ts = F.col("ts").cast("timestamp")
    daily = events.groupBy(F.col("event_type").alias("symbol"), F.to_date(ts).alias("dt")).agg(
        F.max_by("value", "event_id").alias("adj_close"), F.lit(FETCHED).alias("fetched_at")
    )
    gaps = daily.where((F.dayofmonth("dt") + F.length("symbol")) % 7 != 0)
    unequal = spark.createDataFrame(
        [(1, "click", 0.10), (1, "error", 0.15), (1, "purchase", 0.20), (1, "signup", 0.25), (1, "view", 0.30)],
        "portfolio_id BIGINT, symbol STRING, weight DOUBLE")
    equal = spark.createDataFrame(
        [(1, s, 0.2) for s in ("click", "error", "purchase", "signup", "view")], "portfolio_id BIGINT, symbol STRING, weight DOUBLE")
    for prices, weights, (one_day, ten_day) in ((gaps, unequal, EVENT_PRICE_VAR[scale][0]), (daily, equal, EVENT_PRICE_VAR[scale][1])):
        var = R.historical_var(R.daily_portfolio_pct(R.clean_prices(prices, start=None), weights)).first()
        assert var.n_obs == 30
        assert round(var.var_1d_pct, 6) == one_day
        assert round(var.var_10d_pct, 6) == ten_day


def exchanges(df):
    """What the columns are by which a plan shuffles its rows."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    found = re.findall(r"hashpartitioning\(([^)]*?), \d+\)", plan)
    return {tuple(re.sub(r"#\w+", "", c) for c in cols.split(", ")) for cols in found}


def price_rows(spark):
    # Made-up prices; B has no row on the second day, A no close on the third.
    days = [dt.date(2024, 1, d) for d in (2, 3, 4, 5)]
    rows = [("A", days[0], 1.0), ("A", days[1], 2.0), ("A", days[2], None), ("A", days[3], 3.0), ("B", days[0], 4.0), ("B", days[2], 2.0), ("C", days[1], 5.0)]
    clean = spark.createDataFrame(rows, "symbol STRING, dt DATE, adj_close DOUBLE")
    return clean, spark.createDataFrame([(1, "A", 0.5), (1, "B", 0.5), (2, "B", 1.0)], "portfolio_id BIGINT, symbol STRING, weight DOUBLE")


def test_returns_reach_their_portfolio_packed(spark):
    daily = R.daily_portfolio_pct(*price_rows(spark))
    assert {(r.portfolio_id, r.dt.day): r.pct for r in daily.collect()} == {
        (1, 2): 0.0, (1, 3): 50.0, (1, 4): -25.0, (1, 5): 25.0, (2, 2): 0.0, (2, 4): -50.0,
    }
    assert ("portfolio_id", "dt") not in exchanges(daily)
    assert R.var_backtest(daily, 2)._jdf.queryExecution().optimizedPlan().toString().count("posexplode") == 1


def test_asset_returns_are_not_shuffled_by_day(spark):
    grid = R.asset_returns(*price_rows(spark))
    assert {(r.portfolio_id, r.symbol, r.dt.day): (r.price, r.ret) for r in grid.collect()} == {
        (1, "A", 2): (1.0, None), (1, "A", 3): (2.0, 1.0), (1, "A", 4): (2.0, 0.0), (1, "A", 5): (3.0, 0.5),
        (1, "B", 2): (4.0, None), (1, "B", 3): (4.0, 0.0), (1, "B", 4): (2.0, -0.5), (1, "B", 5): (2.0, 0.0),
        (2, "B", 2): (4.0, None), (2, "B", 4): (2.0, -0.5),
    }
    assert ("portfolio_id", "symbol") not in exchanges(grid)
    charts = R.chart_series(grid).where("portfolio_id = 1").collect()
    assert all(list(r.prices) == ["A", "B"] for r in charts)


def _shuffled_bytes(spark, df):
    """Size of the rows in the shuffles of ``df``, before compression."""
    df.collect()
    sizes, nodes = [], [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        kind = node.getClass().getSimpleName()
        if kind == "ShuffleExchangeExec":
            sizes.append(node.metrics().apply("dataSize").value())
        if kind == "AdaptiveSparkPlanExec":
            nodes.append(node.executedPlan())
        elif kind.endswith("QueryStageExec"):
            nodes.append(node.plan())
        children = node.children()
        nodes += [children.apply(i) for i in range(children.size())]
    return sum(sizes)


def test_returns_are_not_shuffled_for_each_holding(spark):
    # Made-up prices: every portfolio holds the same two symbols.
    days = [dt.date(2024, 1, 1) + dt.timedelta(d) for d in range(200)]
    prices = _prices(spark, [(s, d, 100.0 + d.day) for s in ("A", "B") for d in days])
    holdings = spark.range(3000).select(
        F.col("id").alias("portfolio_id"), F.explode(F.array(F.lit("A"), F.lit("B"))).alias("symbol"), F.lit(0.5).alias("weight")
    )
    daily = R.daily_portfolio_pct(R.clean_prices(prices), holdings)
    one_value_per_holding_and_day = 8 * holdings.count() * len(days)
    assert 0 < _shuffled_bytes(spark, daily) < one_value_per_holding_and_day / 2
    assert daily.count() == 3000 * len(days)
    assert daily.select(F.round("pct", 9).alias("pct"), "dt").distinct().count() == len(days)
