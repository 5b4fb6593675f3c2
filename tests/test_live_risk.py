"""The live risk monitor against the closes and daily values computed at once."""

import numpy as np
import pytest

from marketlake.operators import risk as R
from marketlake.operators import ticks as K
from marketlake.plans import ticks
from marketlake.sources import tables
from marketlake.streaming import jobs


@pytest.fixture(scope="module")
def expected(spark, base):
    """Each portfolio's figures by a plain scan of its daily values."""
    closes = ticks.daily_close_from_ticks(spark, base)
    holdings = R.clean_holdings(tables.read_table(spark, base, "portfolio_weights"))
    last = {}
    for r in closes.collect():
        last[r.product_id] = max(last.get(r.product_id, r.last_time), r.last_time)
    as_of = {}
    for r in holdings.collect():
        if r.symbol in last:
            as_of[r.portfolio_id] = max(as_of.get(r.portfolio_id, last[r.symbol]), last[r.symbol])
    series = {}
    for r in R.daily_portfolio_pct(K.close_prices(closes), holdings).collect():
        series.setdefault(r.portfolio_id, []).append((r.dt, r.pct))
    rows = {}
    for p, days in series.items():
        days.sort()
        prior = [x for _, x in days[:-1]]
        var = float(np.quantile(prior, 0.05)) if prior else None
        breach = days[-1][1] < var - 1e-9 if prior else None
        rows[p] = (days[-1][0], as_of[p], round(days[-1][1], 8), len(prior), var and round(var, 8), breach)
    return rows


def _rows(df):
    rows = df.collect()
    found = {r.portfolio_id: (r.dt, r.as_of, round(r.pct, 8), r.n_prior, r.var_1d_pct and round(r.var_1d_pct, 8), r.breach) for r in rows}
    assert len(found) == len(rows)
    return found


def test_any_order_of_arrival_and_a_restart(spark, base, expected, tmp_path):
    frames = spark.read.parquet(f"{base}/feed_frames.parquet")
    weights = tables.read_table(spark, base, "portfolio_weights")
    folder = tmp_path / "feed"
    places = {k: str(tmp_path / k) for k in ("closes", "table", "checkpoint")}
    # Frames arrive out of order, some of them twice, and the job is started anew in between.
    for part in (2, 0, 1):
        some = frames.where(f"pmod(hash(offset, partition), 3) = {part} OR pmod(hash(offset), 11) = 0")
        some.coalesce(2).write.mode("append").parquet(str(folder))
        got = jobs.live_basket_risk(spark, str(folder), weights, limit=1, **places)
    assert _rows(got) == expected


def test_first_day_and_breach(spark):
    daily = spark.createDataFrame(
        [(1, "2024-01-01", 0.0), (2, "2024-01-01", 0.0), (2, "2024-01-02", -1.0), (2, "2024-01-03", -2.0),
         (3, "2024-01-01", -1.0), (3, "2024-01-02", -1.0)],
        "portfolio_id long, day string, pct double").selectExpr("portfolio_id", "to_date(day) AS dt", "pct")
    got = {r.portfolio_id: (r.pct, r.n_prior, r.var_1d_pct, r.breach) for r in R.current_risk(daily).collect()}
    assert got == {1: (0.0, 0, None, None), 2: (-2.0, 2, -0.95, True), 3: (-1.0, 1, -1.0, False)}


def test_empty_feed(spark, base, tmp_path):
    frames = spark.read.parquet(f"{base}/feed_frames.parquet")
    frames.limit(0).write.parquet(str(tmp_path / "feed"))
    weights = tables.read_table(spark, base, "portfolio_weights")
    assert jobs.live_basket_risk(spark, str(tmp_path / "feed"), weights).collect() == []
