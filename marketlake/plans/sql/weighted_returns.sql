-- include: _prices_holdings.cte
SELECT portfolio_id, symbol, dt, weight, weight * ret AS weighted_ret FROM rets
