"""Risk jobs over downloaded daily prices (``daily_prices``) and holdings
(``portfolio_weights``). Every portfolio is computed in one run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators import risk
from marketlake.session import new_location
from marketlake.sources import tables


def _prices(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.read_table(spark, base_dir, "daily_prices")


def _weights(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.read_table(spark, base_dir, "portfolio_weights")


def _inputs(spark: SparkSession, base_dir: str, start: str | None = risk.DEFAULT_START, end: str | None = None):
    clean = risk.clean_prices(_prices(spark, base_dir), start, end)
    holdings = risk.clean_holdings(_weights(spark, base_dir))
    return clean, holdings


def _daily(spark: SparkSession, base_dir: str) -> DataFrame:
    clean, holdings = _inputs(spark, base_dir)
    return risk.daily_portfolio_pct(clean, holdings)


def price_history(spark: SparkSession, base_dir: str, start: str = risk.DEFAULT_START, end: str | None = None) -> DataFrame:
    """Adjusted daily close of every held symbol from ``start`` (end exclusive)."""
    return risk.price_history(_prices(spark, base_dir), _weights(spark, base_dir), start, end)


def prices_merge(spark: SparkSession, base_dir: str, table: str | None = None) -> DataFrame:
    """Upsert downloads into one price table; a later download of a day wins."""
    path = table or new_location(spark, "prices")
    return tables.merge_by_key(
        spark, path, risk.latest_download(_prices(spark, base_dir)), keys=["symbol", "dt"], order=["fetched_at"]
    )


def price_validation(
    spark: SparkSession, base_dir: str, price_table: str | None = None
) -> DataFrame:
    """Quarantine untrustworthy price rows with their reasons; the clean rows
    are merged into a price table (a later download of a day wins)."""
    prices = _prices(spark, base_dir)
    flagged = tables.write_table(risk.price_problems(prices), new_location(spark, "price_quarantine"))
    clean = risk.clean_price_rows(prices)
    tables.merge_by_key(
        spark, price_table or new_location(spark, "clean_prices"), risk.latest_download(clean),
        keys=["symbol", "dt"], order=["fetched_at"],
    )
    return flagged


def price_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coverage of each symbol's downloaded history."""
    return risk.price_coverage(_prices(spark, base_dir))


def holdings_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pre-run checks of each portfolio's holdings."""
    return risk.holdings_check(_weights(spark, base_dir), _prices(spark, base_dir))


def asset_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forward-filled prices and daily returns of each holding on its
    portfolio's calendar."""
    clean, holdings = _inputs(spark, base_dir)
    return risk.asset_returns(clean, holdings).drop("weight")


def weighted_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each holding's daily return times its weight."""
    clean, holdings = _inputs(spark, base_dir)
    return risk.weighted_returns(risk.asset_returns(clean, holdings))


def portfolio_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily portfolio return in percent."""
    return _daily(spark, base_dir)


def chart_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per portfolio and day: symbol prices and returns beside the portfolio return."""
    clean, holdings = _inputs(spark, base_dir)
    # Each portfolio is brought together while its days are still packed.
    packed = risk.packed_asset_returns(clean, holdings).repartition("portfolio_id")
    return risk.chart_series(risk.unpack_asset_returns(packed))


def portfolio_var(spark: SparkSession, base_dir: str) -> DataFrame:
    """Historical 1-day and 10-day 95% VaR of every portfolio, written to a risk table."""
    var = risk.historical_var(_daily(spark, base_dir))
    return tables.write_table(var, new_location(spark, "portfolio_var"))


def expected_shortfall(spark: SparkSession, base_dir: str) -> DataFrame:
    """95% Expected Shortfall per portfolio."""
    return risk.expected_shortfall(_daily(spark, base_dir))


def var_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Historical VaR from a quantile sketch, for very many portfolios."""
    return risk.approx_var(_daily(spark, base_dir))


def rolling_var(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trailing 250-day historical VaR per portfolio and day."""
    return risk.rolling_var(_daily(spark, base_dir))


def parametric_var(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normal-distribution VaR from the mean and spread of daily returns."""
    return risk.parametric_var(_daily(spark, base_dir))


def ewma_volatility(spark: SparkSession, base_dir: str) -> DataFrame:
    """EWMA daily volatility per portfolio and the VaR it implies."""
    return risk.ewma_volatility(_daily(spark, base_dir))


def asset_var(spark: SparkSession, base_dir: str) -> DataFrame:
    """Standalone historical VaR of each symbol."""
    return risk.asset_var(risk.clean_prices(_prices(spark, base_dir)))


def portfolio_risk_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean, volatility, extremes and maximum drawdown per portfolio."""
    return risk.risk_metrics(_daily(spark, base_dir))


def portfolio_var_contributions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each holding's contribution to its portfolio's historical VaR; the
    contributions of a portfolio add up to its VaR."""
    clean, holdings = _inputs(spark, base_dir)
    return risk.var_contributions(clean, holdings)


def drawdown_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each portfolio's drawdown episodes: peak, trough, recovery and depth."""
    return risk.drawdown_periods(_daily(spark, base_dir))


def var_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exceptions of each portfolio's returns below the previous day's
    trailing-year VaR, and their rate."""
    return risk.var_backtest(_daily(spark, base_dir))


def stressed_var(spark: SparkSession, base_dir: str) -> DataFrame:
    """Worst trailing-year VaR of each portfolio and when it occurred, beside
    the latest one."""
    return risk.stressed_var(_daily(spark, base_dir))


def risk_forecast_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """How well historical, normal and exponentially weighted VaR forecast each
    portfolio's next day: days tested, exceptions and mean quantile loss per model."""
    return risk.compare_forecasts(risk.var_forecasts(_daily(spark, base_dir)))
