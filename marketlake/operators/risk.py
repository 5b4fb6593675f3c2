"""Portfolio risk from daily price histories and holding weights.

Series stay in long form, ``(symbol, dt, ...)`` and ``(portfolio_id, dt, ...)``,
so that every portfolio is computed in the same job. Conventions:

* Prices: the latest download of each (symbol, day) wins; NaN counts as null.
* A portfolio's calendar is the set of days on which any held symbol has a
  price row. Along it each price is filled forward; leading gaps stay null.
* Return = p[t] / p[t-1] - 1 on consecutive calendar days, null if either is
  null or p[t-1] = 0. A gap gives a zero return; the next price carries the move.
* Daily portfolio pct = 100 x the sum of weight x return over non-null terms,
  0 when there are none (so the first day is 0). Weights are used as given.
* VaR is the 5th percentile of the daily pct values, linearly interpolated
  (losses are negative); the 10-day figure scales it by the square root of 10.

Filling forward on a portfolio's calendar never changes a symbol's returns on
its own price days, and every other calendar day contributes zero. So the daily
portfolio pct is computed from per-symbol returns, once per symbol, joined to the
holdings: no (portfolio x symbol x day) grid is shuffled. It is built only where it
is the output (:func:`asset_returns`), from arrays that are already in place.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.operators import ticks

DEFAULT_START = "2020-01-01"
CONFIDENCE = 0.95
HORIZON_DAYS = 10
# Standard normal quantile at 5%, for the variance (parametric) VaR.
Z_95 = 1.6448536269514722
# RiskMetrics decay for daily EWMA variance.
EWMA_LAMBDA = 0.94
TRADING_DAYS_PER_YEAR = 252
ROLLING_WINDOW = 250


def scale_horizon(var: Column, days: int = HORIZON_DAYS) -> Column:
    """Multi-day VaR by the square-root-of-time rule."""
    return var * F.lit(math.sqrt(days))


def nan_to_null(c: Column) -> Column:
    return F.when(~F.isnan(c), c)


# ---------------------------------------------------------------- prices


def latest_download(prices: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """For each (symbol, dt) the row of the latest ``fetched_at``, all columns.

    A hash aggregation whose partial step runs before the shuffle, so repeated
    downloads of a day are reduced where they are read.
    """
    keys = keys or ["symbol", "dt"]
    others = [c for c in prices.columns if c not in keys]
    row = F.struct(*others)
    return (
        prices.groupBy(*keys)
        .agg(F.max_by(row, F.col("fetched_at")).alias("_r"))
        .select(*keys, "_r.*")
        .select(*prices.columns)
    )


def clean_prices(
    prices: DataFrame, start: str | None = DEFAULT_START, end: str | None = None
) -> DataFrame:
    """(symbol, dt, adj_close) from ``start`` (inclusive) to ``end`` (exclusive),
    latest download per day, NaN as null. The date filter reaches the scan."""
    p = prices.select("symbol", "dt", "adj_close", "fetched_at")
    if start is not None:
        p = p.where(F.col("dt") >= F.lit(start).cast("date"))
    if end is not None:
        p = p.where(F.col("dt") < F.lit(end).cast("date"))
    # Partitioned by symbol once: the per-day aggregation below and the
    # per-symbol windows that read its result both reuse this partitioning. A
    # symbol's rows are bounded by its trading days and downloads.
    latest = p.repartition("symbol").groupBy("symbol", "dt").agg(
        F.max_by("adj_close", "fetched_at").alias("adj_close")
    )
    return latest.select("symbol", "dt", nan_to_null(F.col("adj_close")).alias("adj_close"))


def clean_holdings(weights: DataFrame) -> DataFrame:
    """Holdings once each, null weights dropped."""
    return (
        weights.select("portfolio_id", "symbol", "weight")
        .where(F.col("weight").isNotNull())
        .dropDuplicates(["portfolio_id", "symbol"])
    )


def held_symbols(weights: DataFrame) -> DataFrame:
    return weights.select("symbol").distinct()


def price_history(
    prices: DataFrame, weights: DataFrame, start: str | None = DEFAULT_START, end: str | None = None
) -> DataFrame:
    """Adjusted close of every held symbol (any weight) per trading day."""
    held = held_symbols(weights)
    selected = prices.join(held, "symbol", "left_semi")
    return clean_prices(selected, start, end)


def symbol_returns(clean: DataFrame) -> DataFrame:
    """Each symbol's simple return on its own price days: the price over the last
    earlier non-null price, minus one; null without one or when it is 0.

    One window per symbol over its own days; a symbol's history is bounded by
    the number of trading days, whatever the data volume.
    """
    w = Window.partitionBy("symbol").orderBy("dt")
    prev = F.last("adj_close", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1))
    ret = F.when(
        F.col("adj_close").isNotNull() & prev.isNotNull() & (prev != 0),
        F.col("adj_close") / prev - 1,
    )
    return clean.select("symbol", "dt", "adj_close", ret.alias("ret"))


def _packed(series: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """One row per key with arrays of the days and of the values on them."""
    rows = series.groupBy(*keys).agg(F.collect_list(F.struct("dt", *values)).alias("_rows"))
    return rows.select(*keys, *[F.col(f"_rows.{c}").alias(c) for c in ("dt", *values)])


def _unpacked(packed: DataFrame, values: list[str]) -> DataFrame:
    """The rows of :func:`_packed` again, with all other columns."""
    others = [c for c in packed.columns if c not in ("dt", *values)]
    placed = packed.select(*others, *values, F.posexplode("dt").alias("_at", "dt"))
    return placed.select(*others, "dt", *[F.get(c, F.col("_at")).alias(c) for c in values])


# Days in a span: a portfolio's calendar has one bit per day, in one number per span.
SPAN_DAYS = 64
_SPAN = f"floor(unix_date(dt) / {SPAN_DAYS})"
_DAY = f"CAST(pmod(unix_date(dt), {SPAN_DAYS}) AS INT)"
# Groups of portfolios that are computed together: each gets every series once.
PORTFOLIO_GROUPS = 16


def daily_portfolio_pct(
    clean: DataFrame, holdings: DataFrame, empty_day_as_zero: bool = True
) -> DataFrame:
    """Daily portfolio pct for every portfolio with a priced holding.

    Portfolios are dealt into groups, and the days into spans. The returns of a span go
    once to each group, where all its holdings read them. So what is shuffled grows with
    the symbols and with the holdings, not with the days of every holding, and a task has
    one group's days of a span at a time.

    A day on which no holding has a return (the first day, for one) counts as
    0%. With ``empty_day_as_zero=False`` such days are left out instead.
    """
    tasks = int(clean.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    group = F.pmod(F.xxhash64("portfolio_id"), F.lit(PORTFOLIO_GROUPS))
    every_group = F.explode(F.sequence(F.lit(0), F.lit(PORTFOLIO_GROUPS - 1)))
    place = (F.col("span") * PORTFOLIO_GROUPS + F.col("_group")).alias("_place")
    series = _packed(symbol_returns(clean).withColumn("span", F.expr(_SPAN)), ["symbol", "span"], ["ret"])
    series = series.withColumn("_group", every_group).select(place, "symbol", "dt", "ret", F.lit(0).alias("_holding"))
    spans = clean.select(F.expr(_SPAN).alias("span")).distinct()
    held = drop_missing(holdings, "symbol").withColumn("_group", group).crossJoin(F.broadcast(spans))
    held = held.select(place, "symbol", "portfolio_id", "weight", F.lit(1).alias("_holding"))
    # Each holding takes over the series before it. A join would shuffle by symbol as well,
    # and the terms of a portfolio's day would have to be brought together again.
    both = held.unionByName(series, allowMissingColumns=True).repartition(tasks, "_place")
    w = Window.partitionBy("_place", "symbol").orderBy("_holding").rowsBetween(Window.unboundedPreceding, 0)
    matched = both.select("_place", "portfolio_id", "weight", "_holding", *[F.first(c).over(w).alias(c) for c in ("dt", "ret")])
    terms = _unpacked(matched.where("_holding = 1").drop("_holding"), ["ret"])
    total = F.sum(F.col("weight") * F.col("ret"))
    if empty_day_as_zero:
        total = F.coalesce(total, F.lit(0.0))
    # A portfolio's day has one place, which is named so that its terms are summed there.
    daily = terms.groupBy("_place", "portfolio_id", "dt").agg((total * 100).alias("pct")).drop("_place")
    return daily if empty_day_as_zero else drop_missing(daily, "pct")


def drop_missing(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is not null."""
    return df.where(F.col(column).isNotNull())


def to_wide(series: DataFrame, value: str, symbols: list[str], key: str = "dt") -> DataFrame:
    """Chart-ready wide table: one row per ``key`` value and one column per
    symbol. The symbols are given, so the pivot needs no extra pass to find them."""
    return series.groupBy(key).pivot("symbol", symbols).agg(F.first(value, ignorenulls=True))


def filled_returns(clean: DataFrame) -> DataFrame:
    """Each symbol's forward-filled price and its return on every day on which any
    symbol has a price row.

    They hold for every portfolio. Its calendar has all days of its symbols, so between
    two calendar days a price moves only on the later one; on other days both are equal."""
    days = clean.select("dt").distinct()
    grid = clean.select("symbol").distinct().crossJoin(F.broadcast(days)).join(clean, ["symbol", "dt"], "left")
    w = Window.partitionBy("symbol").orderBy("dt")
    price = F.last("adj_close", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    filled = grid.select("symbol", "dt", price.alias("price"))
    prev = F.lag("price").over(w)
    ret = F.when(F.col("price").isNotNull() & prev.isNotNull() & (prev != 0), F.col("price") / prev - 1)
    return filled.select("symbol", "dt", "price", ret.alias("ret"))


def packed_asset_returns(clean: DataFrame, holdings: DataFrame) -> DataFrame:
    """:func:`asset_returns` with the days of a span in arrays, and the calendar's days
    among them as bits (``calendar``), so that little is shuffled."""
    own = clean.groupBy("symbol", F.expr(_SPAN).alias("span")).agg(F.bit_or(F.expr(f"shiftleft(1L, {_DAY})")).alias("days"))
    calendar = holdings.join(own, "symbol").groupBy("portfolio_id", "span").agg(F.bit_or("days").alias("calendar"))
    series = _packed(filled_returns(clean).withColumn("span", F.expr(_SPAN)), ["symbol", "span"], ["price", "ret"])
    return holdings.join(calendar, "portfolio_id").join(series, ["symbol", "span"])


def unpack_asset_returns(packed: DataFrame) -> DataFrame:
    rows = _unpacked(packed, ["price", "ret"]).where(F.expr(f"getbit(calendar, {_DAY}) = 1"))
    return rows.select("portfolio_id", "symbol", "dt", "weight", "price", "ret")


def asset_returns(clean: DataFrame, holdings: DataFrame) -> DataFrame:
    """One row per portfolio, held symbol with prices, and calendar day: the
    forward-filled price and the return from the previous calendar day."""
    return unpack_asset_returns(packed_asset_returns(clean, holdings))


def weighted_returns(asset_rets: DataFrame) -> DataFrame:
    return asset_rets.select(
        "portfolio_id",
        "symbol",
        "dt",
        "weight",
        (F.col("weight") * F.col("ret")).alias("weighted_ret"),
    )


def chart_series(asset_rets: DataFrame) -> DataFrame:
    """Per portfolio and day: symbol -> price and symbol -> return maps (nulls
    left out, symbols in order) beside the portfolio pct."""
    entry_price = F.when(F.col("price").isNotNull(), F.struct("symbol", "price"))
    entry_ret = F.when(F.col("ret").isNotNull(), F.struct("symbol", "ret"))
    return asset_rets.groupBy("portfolio_id", "dt").agg(
        F.map_from_entries(F.sort_array(F.collect_list(entry_price))).alias("prices"),
        F.map_from_entries(F.sort_array(F.collect_list(entry_ret))).alias("returns"),
        (F.coalesce(F.sum(F.col("weight") * F.col("ret")), F.lit(0.0)) * 100).alias("portfolio_pct"),
    )


# ---------------------------------------------------------------- risk figures


def historical_var(daily: DataFrame, key: str = "portfolio_id", value: str = "pct") -> DataFrame:
    """Exact historical VaR: the interpolated 5th percentile of each key's values.

    The exact percentile holds a key's values in memory; it is applied to daily
    series, whose length is bounded by the calendar.
    """
    var = F.percentile(F.col(value), 1 - CONFIDENCE)
    return daily.where(F.col(value).isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).alias("n_obs"), var.alias("var_1d_pct")
    ).select(key, "n_obs", "var_1d_pct", scale_horizon(F.col("var_1d_pct")).alias("var_10d_pct"))


def var_contributions(clean: DataFrame, holdings: DataFrame) -> DataFrame:
    """Split each portfolio's historical 1-day VaR over its holdings.

    The VaR interpolates between the daily values of rank k and k + 1 (ranks
    from 0, k = floor(0.05 x (n - 1)), ties in value ordered by date). A
    holding's contribution is the same interpolation of its own daily terms on
    those two days, so the contributions of a portfolio add up to its VaR.
    Holdings with no return on those days contribute 0.

    The ranking is a window over each portfolio's daily series (bounded by its
    calendar); the returns of its holdings are then looked up on its two VaR days
    alone.
    """
    daily = daily_portfolio_pct(clean, holdings)
    w = Window.partitionBy("portfolio_id").orderBy("pct", "dt")
    ranked = daily.select(
        "portfolio_id",
        "dt",
        (F.row_number().over(w) - 1).alias("_rank"),
        F.count(F.lit(1)).over(Window.partitionBy("portfolio_id")).alias("_n"),
    )
    h = (F.col("_n") - 1) * (1 - CONFIDENCE)
    k = F.floor(h)
    weight = (
        F.when(F.col("_rank") == k, 1 - (h - k))
        .when(F.col("_rank") == k + 1, h - k)
    )
    var_days = ranked.select("portfolio_id", "dt", weight.alias("_w")).where(
        F.col("_w").isNotNull() & (F.col("_w") != 0)
    )
    terms = holdings.join(var_days, "portfolio_id").join(symbol_returns(clean), ["symbol", "dt"])
    term = F.coalesce(F.col("weight") * F.col("ret") * 100, F.lit(0.0))
    parts = terms.groupBy("portfolio_id", "symbol").agg(F.sum(F.col("_w") * term).alias("contribution_1d_pct"))
    priced = holdings.join(clean.select("symbol").distinct(), "symbol", "left_semi")
    out = priced.join(parts, ["portfolio_id", "symbol"], "left").select(
        "portfolio_id",
        "symbol",
        "weight",
        F.coalesce("contribution_1d_pct", F.lit(0.0)).alias("contribution_1d_pct"),
    )
    return out.withColumn("contribution_10d_pct", scale_horizon(F.col("contribution_1d_pct")))


def approx_var(daily: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Historical VaR from a quantile sketch: rank error at most n / accuracy, in
    bounded memory per portfolio."""
    var = F.percentile_approx("pct", 1 - CONFIDENCE, accuracy)
    return daily.groupBy("portfolio_id").agg(
        F.count(F.lit(1)).alias("n_obs"), var.alias("var_1d_pct")
    ).select("portfolio_id", "n_obs", "var_1d_pct", scale_horizon(F.col("var_1d_pct")).alias("var_10d_pct"))


def expected_shortfall(daily: DataFrame) -> DataFrame:
    """Mean daily pct on days at or below the historical VaR."""
    own = Window.partitionBy("portfolio_id")
    var = F.percentile("pct", 1 - CONFIDENCE).over(own)
    known = drop_missing(daily, "pct").select("*", F.count("pct").over(own).alias("n_obs"), var.alias("var_1d_pct"))
    tail = known.groupBy("portfolio_id", "n_obs", "var_1d_pct").agg(
        F.count_if(F.col("pct") <= F.col("var_1d_pct")).alias("n_tail"),
        F.avg(F.when(F.col("pct") <= F.col("var_1d_pct"), F.col("pct"))).alias("es_1d_pct"),
    )
    return tail.select(
        "portfolio_id",
        "n_obs",
        "var_1d_pct",
        "n_tail",
        "es_1d_pct",
        scale_horizon(F.col("es_1d_pct")).alias("es_10d_pct"),
    )


def parametric_var(daily: DataFrame) -> DataFrame:
    """Normal (variance) VaR: mean - z x sample standard deviation."""
    stats = daily.groupBy("portfolio_id").agg(
        F.count(F.lit(1)).alias("n_obs"),
        F.avg("pct").alias("mean_pct"),
        F.stddev_samp("pct").alias("stdev_pct"),
    )
    sd = F.when(F.col("n_obs") >= 2, F.col("stdev_pct"))
    var = F.col("mean_pct") - F.lit(Z_95) * F.col("stdev_pct")
    return stats.withColumn("stdev_pct", sd).select(
        "portfolio_id",
        "n_obs",
        "mean_pct",
        "stdev_pct",
        var.alias("var_1d_pct"),
        scale_horizon(var).alias("var_10d_pct"),
    )


def _rolling_var_group(window: int):
    # Nested, so it is shipped to the Python workers by value.
    def compute(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("dt")
        q = pdf["pct"].rolling(window, min_periods=window).quantile(1 - CONFIDENCE, interpolation="linear")
        out = pd.DataFrame({"portfolio_id": pdf["portfolio_id"].to_numpy(), "dt": pdf["dt"].to_numpy(), "var_1d_pct": q.to_numpy()})
        out["next_dt"], out["next_pct"] = pdf["dt"].shift(-1).to_numpy(), pdf["pct"].shift(-1).to_numpy()
        out = out[out["var_1d_pct"].notna()]
        out["var_10d_pct"] = out["var_1d_pct"] * math.sqrt(HORIZON_DAYS)
        return out

    return compute


def rolling_var(daily: DataFrame, window: int = ROLLING_WINDOW) -> DataFrame:
    """Trailing-window historical VaR per portfolio and day, for days with a
    full window of ``window`` values (interpolated 5th percentile).

    A window percentile in SQL re-sorts the whole frame for every row; a rolling
    quantile keeps the frame ordered as it slides. Each portfolio's series is
    bounded by its calendar, so it is processed as one pandas batch, and the
    portfolios are spread over tasks by the grouping shuffle.
    """
    return _rolling_var_and_next(daily, window).select("portfolio_id", "dt", "var_1d_pct", "var_10d_pct")


def _rolling_var_and_next(daily: DataFrame, window: int) -> DataFrame:
    """The rolling VaR beside the following day and its return."""
    return daily.select("portfolio_id", "dt", "pct").groupBy("portfolio_id").applyInPandas(
        _rolling_var_group(window),
        "portfolio_id BIGINT, dt DATE, var_1d_pct DOUBLE, var_10d_pct DOUBLE, next_dt DATE, next_pct DOUBLE",
    )


def var_backtest(daily: DataFrame, window: int = ROLLING_WINDOW) -> DataFrame:
    """Backtest of the trailing-window VaR: each day that has a VaR on the
    previous calendar day is tested, and it is an exception when its return is
    below that VaR. Per portfolio: days tested, exceptions and their rate (near
    5 % for a well-calibrated model).

    The pass over a portfolio's series that finds its rolling VaR also gives the day
    after, so the series is computed once.
    """
    tested = _rolling_var_and_next(daily, window).where(F.col("next_dt").isNotNull())
    stats = tested.groupBy("portfolio_id").agg(
        F.count(F.lit(1)).alias("days_tested"),
        F.count_if(F.col("next_pct") < F.col("var_1d_pct")).alias("exceptions"),
    )
    return stats.withColumn("exception_rate", F.col("exceptions") / F.col("days_tested"))


def stressed_var(daily: DataFrame, window: int = ROLLING_WINDOW) -> DataFrame:
    """Stressed VaR: per portfolio, the worst (lowest) trailing-window VaR over
    its history and the day that window ends, beside the latest trailing VaR.
    One aggregation over the rolling VaR, with ``min_by``/``max_by`` (ties in
    value take the earliest day)."""
    rolling = rolling_var(daily, window)
    agg = rolling.groupBy("portfolio_id").agg(
        F.min_by(F.struct("var_1d_pct", "dt"), F.struct("var_1d_pct", "dt")).alias("_worst"),
        F.max_by("var_1d_pct", "dt").alias("current_var_1d_pct"),
    )
    return agg.select(
        "portfolio_id",
        F.col("_worst.dt").alias("stressed_dt"),
        F.col("_worst.var_1d_pct").alias("stressed_var_1d_pct"),
        scale_horizon(F.col("_worst.var_1d_pct")).alias("stressed_var_10d_pct"),
        "current_var_1d_pct",
    )


def _ewma_group(decay: float):
    # A nested function is shipped to the Python workers by value, so they need
    # not import this package.
    def compute(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("dt")
        vol = np.sqrt(pdf["pct"].pow(2).ewm(alpha=1 - decay, adjust=False).mean().to_numpy())
        return pd.DataFrame(
            {"portfolio_id": pdf["portfolio_id"].to_numpy(), "dt": pdf["dt"].to_numpy(), "vol_pct": vol, "var_1d_pct": -Z_95 * vol}
        )

    return compute


def ewma_volatility(daily: DataFrame) -> DataFrame:
    """EWMA variance v_1 = x_1^2, v_t = 0.94 v_(t-1) + 0.06 x_t^2 per portfolio,
    with the volatility and the zero-mean normal VaR it implies.

    The recurrence is sequential in time, so each portfolio's series (bounded by
    its calendar) is processed in one pandas batch; portfolios are spread over
    tasks by the grouping shuffle.
    """
    return daily.select("portfolio_id", "dt", "pct").groupBy("portfolio_id").applyInPandas(
        _ewma_group(EWMA_LAMBDA), "portfolio_id BIGINT, dt DATE, vol_pct DOUBLE, var_1d_pct DOUBLE"
    )


# A return this much below a VaR, in percent, counts as below it; less is rounding.
VAR_TOLERANCE = 1e-9


def _forecast_group(window: int, decay: float):
    # Nested, so it is shipped to the Python workers by value.
    def compute(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("dt").reset_index(drop=True)
        x = pdf["pct"].to_numpy(dtype="float64")
        if len(x) <= window:
            return pdf.head(0).assign(historical=0.0, normal=0.0, ewma=0.0)
        # The values before each tested day. Each window is summed afresh, as a running
        # sum would carry the rounding of one extreme day through all later ones.
        before = np.lib.stride_tricks.sliding_window_view(x, window)[:-1]
        variance = pdf["pct"].pow(2).ewm(alpha=1 - decay, adjust=False).mean().to_numpy()
        return pd.DataFrame(
            {
                "portfolio_id": pdf["portfolio_id"].to_numpy()[window:],
                "dt": pdf["dt"].to_numpy()[window:],
                "pct": x[window:],
                "historical": np.quantile(before, 1 - CONFIDENCE, axis=1),
                "normal": before.mean(axis=1) - Z_95 * before.std(axis=1, ddof=1),
                "ewma": -Z_95 * np.sqrt(variance[window - 1 : -1]),
            }
        )

    return compute


def var_forecasts(daily: DataFrame, window: int = ROLLING_WINDOW) -> DataFrame:
    """What three VaR models said on the day before about each portfolio day with at
    least ``window`` earlier values: the percentile of the last ``window`` values, the
    normal VaR of the same values, and the exponentially weighted VaR.

    Each portfolio's series, bounded by its calendar, is one pandas batch; the grouping
    shuffle spreads the portfolios over tasks.
    """
    return daily.select("portfolio_id", "dt", "pct").groupBy("portfolio_id").applyInPandas(
        _forecast_group(window, EWMA_LAMBDA),
        "portfolio_id BIGINT, dt DATE, pct DOUBLE, historical DOUBLE, normal DOUBLE, ewma DOUBLE",
    )


def compare_forecasts(forecasts: DataFrame) -> DataFrame:
    """Score the models of :func:`var_forecasts` per portfolio: days tested, exceptions
    (returns below the forecast) and the mean quantile loss.

    The loss weighs a return above the forecast with 5 % and one below it with 95 % of
    the distance, so on average the true 5th percentile has the smallest. Unlike the
    count of exceptions, it tells a forecast that is always too cautious from a good one.
    """
    models = F.array(*[F.struct(F.lit(m).alias("model"), F.col(m).alias("var")) for m in ("historical", "normal", "ewma")])
    scored = forecasts.select("portfolio_id", "pct", F.inline(models))
    over = F.col("pct") - F.col("var")
    tail = 1 - CONFIDENCE
    return scored.groupBy("portfolio_id", "model").agg(
        F.count(F.lit(1)).alias("days"),
        F.count_if(over < -VAR_TOLERANCE).alias("exceptions"),
        F.avg(F.when(over >= 0, over * tail).otherwise(-over * CONFIDENCE)).alias("mean_loss"),
    )


def current_risk(daily: DataFrame) -> DataFrame:
    """Each portfolio's last day beside the historical VaR of the days before it:
    ``breach`` tells whether it loses more than that, and is null on a first day.

    Both steps group by portfolio, so its daily series, bounded by the calendar, is
    shuffled once."""
    last = F.max("dt").over(Window.partitionBy("portfolio_id"))
    prior = F.col("dt") < F.col("_last")
    figures = daily.withColumn("_last", last).groupBy("portfolio_id").agg(
        F.max("dt").alias("dt"),
        F.max_by("pct", "dt").alias("pct"),
        F.count_if(prior).alias("n_prior"),
        F.percentile(F.when(prior, F.col("pct")), 1 - CONFIDENCE).alias("var_1d_pct"),
    )
    return figures.withColumn("breach", F.col("pct") < F.col("var_1d_pct") - VAR_TOLERANCE)


def basket_risk(closes: DataFrame, holdings: DataFrame) -> DataFrame:
    """:func:`current_risk` of portfolios priced by daily closes from the feed, with
    ``as_of``, the time of the latest tick of any of their products."""
    figures = current_risk(daily_portfolio_pct(ticks.close_prices(closes), holdings))
    latest = closes.groupBy(F.col("product_id").alias("symbol")).agg(F.max("last_time").alias("last_time"))
    as_of = holdings.join(latest, "symbol").groupBy("portfolio_id").agg(F.max("last_time").alias("as_of"))
    return figures.join(as_of, "portfolio_id").select("portfolio_id", "dt", "as_of", "pct", "n_prior", "var_1d_pct", "breach")


def wealth_path(daily: DataFrame) -> DataFrame:
    """Add wealth ``_w`` = prod(1 + pct / 100) from a start of 1, and its running
    peak ``_peak`` (the start counts), per portfolio in date order.

    The product is a window sum of logarithms with the sign and zeros tracked,
    and the peak a window max, so both stay in the JVM; each window covers one
    portfolio's daily series, bounded by its calendar.
    """
    w = Window.partitionBy("portfolio_id").orderBy("dt").rowsBetween(Window.unboundedPreceding, 0)
    growth = 1 + F.col("pct") / 100
    log_abs = F.sum(F.when(growth != 0, F.log(F.abs(growth))).otherwise(0.0)).over(w)
    negatives = F.sum(F.when(growth < 0, 1).otherwise(0)).over(w)
    zeros = F.sum(F.when(growth == 0, 1).otherwise(0)).over(w)
    wealth = F.when(zeros > 0, F.lit(0.0)).otherwise(
        F.when(negatives % 2 == 1, -1.0).otherwise(1.0) * F.exp(log_abs)
    )
    with_w = daily.withColumn("_w", wealth)
    return with_w.withColumn("_peak", F.greatest(F.lit(1.0), F.max("_w").over(w)))


def drawdown_periods(daily: DataFrame) -> DataFrame:
    """Each drawdown episode of each portfolio: the peak day, the trough day, the
    recovery day (the first day wealth is back at the peak; null while under
    water) and the depth in percent.

    Days at a running peak open an episode; numbering them with a running count
    gives every day its episode, so episodes are plain groups. Each portfolio is
    one window over its calendar; no sequential scan leaves the JVM.
    """
    path = wealth_path(daily)
    w = Window.partitionBy("portfolio_id").orderBy("dt").rowsBetween(Window.unboundedPreceding, 0)
    at_peak = F.col("_w") >= F.col("_peak")
    numbered = path.withColumn("_episode", F.sum(F.when(at_peak, 1).otherwise(0)).over(w))
    below = ~(F.col("_w") >= F.col("_peak"))
    episodes = numbered.groupBy("portfolio_id", "_episode").agg(
        F.min(F.when(F.col("_w") >= F.col("_peak"), F.col("dt"))).alias("peak_dt"),
        F.min_by(F.when(below, F.col("dt")), F.when(below, F.struct("_w", "dt"))).alias("trough_dt"),
        F.min(F.when(below, F.col("_w") / F.col("_peak") - 1)).alias("_depth"),
    )
    ew = Window.partitionBy("portfolio_id").orderBy("_episode")
    with_recovery = episodes.withColumn("recovery_dt", F.lead("peak_dt").over(ew))
    return with_recovery.where(F.col("_depth").isNotNull()).select(
        "portfolio_id",
        "peak_dt",
        "trough_dt",
        "recovery_dt",
        (F.col("_depth") * 100).alias("depth_pct"),
    )


def risk_metrics(daily: DataFrame) -> DataFrame:
    """Mean, volatility, annualized volatility, extremes and maximum drawdown.

    Wealth W_t = prod(1 + x_k / 100) is built with window sums of logarithms
    (with the sign and zeros tracked), its running peak with a window max, so
    the drawdown stays in the JVM.
    """
    with_dd = wealth_path(daily).withColumn("_dd", F.col("_w") / F.col("_peak") - 1)
    stats = with_dd.groupBy("portfolio_id").agg(
        F.count(F.lit(1)).alias("n_obs"),
        F.avg("pct").alias("mean_pct"),
        F.stddev_samp("pct").alias("stdev_pct"),
        F.min("pct").alias("min_pct"),
        F.max("pct").alias("max_pct"),
        F.min("_dd").alias("_min_dd"),
    )
    sd = F.when(F.col("n_obs") >= 2, F.col("stdev_pct"))
    return stats.select(
        "portfolio_id",
        "n_obs",
        "mean_pct",
        sd.alias("stdev_pct"),
        (sd * F.lit(math.sqrt(TRADING_DAYS_PER_YEAR))).alias("annual_vol_pct"),
        "min_pct",
        "max_pct",
        (F.least(F.col("_min_dd"), F.lit(0.0)) * 100).alias("max_drawdown_pct"),
    )


def asset_var(clean: DataFrame) -> DataFrame:
    """Standalone historical VaR of each symbol, in percent, from returns along its
    own days with the price filled forward (a day without a close returns 0)."""
    w = Window.partitionBy("symbol").orderBy("dt")
    price = F.last("adj_close", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    filled = clean.withColumn("_p", price)
    prev = F.lag("_p").over(w)
    pct = F.when(F.col("_p").isNotNull() & prev.isNotNull() & (prev != 0), (F.col("_p") / prev - 1) * 100)
    return historical_var(filled.select("symbol", pct.alias("pct")), key="symbol")


# ---------------------------------------------------------------- checks


def _problems() -> Column:
    """Reasons a price row cannot be trusted, as an array (empty when clean)."""
    adj = F.col("adj_close")
    reasons = F.array(
        F.when(adj.isNull(), F.lit("missing_adj_close")),
        F.when(F.isnan(adj), F.lit("nan_adj_close")),
        F.when(~F.isnan(adj) & (adj <= 0), F.lit("nonpositive_adj_close")),
        F.when(F.col("high") < F.col("low"), F.lit("high_below_low")),
    )
    return F.filter(reasons, lambda r: r.isNotNull())


def price_problems(prices: DataFrame) -> DataFrame:
    """One row per stored price row (identical rows once) and each reason it
    cannot be trusted: missing, NaN or non-positive adjusted close, high < low."""
    rows = prices.dropDuplicates(["symbol", "dt", "fetched_at"])
    return rows.select(
        "symbol", "dt", "fetched_at", F.explode(_problems()).alias("reason"), "adj_close", "high", "low"
    )


def clean_price_rows(prices: DataFrame) -> DataFrame:
    """Stored price rows with no reason for quarantine, all columns."""
    return prices.where(F.size(_problems()) == 0)


def price_coverage(prices: DataFrame) -> DataFrame:
    """Per symbol: first and last day, days, downloads, re-downloaded days and
    days whose latest download has no usable close."""
    per_day = prices.groupBy("symbol", "dt").agg(
        F.count_distinct("fetched_at").alias("_fetches"),
        F.max_by("adj_close", "fetched_at").alias("_adj"),
    )
    days = per_day.groupBy("symbol").agg(
        F.min("dt").alias("first_dt"),
        F.max("dt").alias("last_dt"),
        F.count(F.lit(1)).alias("days"),
        F.count_if(F.col("_fetches") > 1).alias("refetched_days"),
        F.count_if(F.col("_adj").isNull() | F.isnan("_adj")).alias("missing_adj"),
    )
    fetches = prices.select("symbol", "fetched_at").distinct().groupBy("symbol").agg(
        F.count(F.lit(1)).alias("fetches")
    )
    return days.join(fetches, "symbol").select(
        "symbol", "first_dt", "last_dt", "days", "fetches", "refetched_days", "missing_adj"
    )


def holdings_check(weights: DataFrame, prices: DataFrame) -> DataFrame:
    """Per portfolio: holdings, null and negative weights, weight sum, whether it
    sums to one, and held symbols with no price row at all."""
    holdings = weights.select("portfolio_id", "symbol", "weight").dropDuplicates(["portfolio_id", "symbol"])
    priced = prices.select("symbol").distinct().withColumn("_priced", F.lit(True))
    flagged = holdings.join(priced, "symbol", "left")
    # Summed as exact decimals: a sum of doubles depends on the order of the
    # terms, which a distributed sum does not fix, and the tolerance test sits
    # on weights with six decimals.
    stats = flagged.groupBy("portfolio_id").agg(
        F.count(F.lit(1)).alias("holdings"),
        F.count_if(F.col("weight").isNull()).alias("null_weights"),
        F.count_if(F.col("weight") < 0).alias("negative_weights"),
        F.sum(F.col("weight").cast("decimal(38,18)")).alias("_sum"),
        F.count_if(F.col("_priced").isNull()).alias("unpriced"),
    )
    ok = F.coalesce(F.abs(F.col("_sum") - 1) <= F.lit(0.000001).cast("decimal(38,18)"), F.lit(False))
    return stats.select(
        "portfolio_id", "holdings", "null_weights", "negative_weights",
        F.col("_sum").cast("double").alias("weight_sum"), ok.alias("sums_to_one"), "unpriced",
    )
