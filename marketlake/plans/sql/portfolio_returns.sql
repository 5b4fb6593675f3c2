-- include: _prices_holdings.cte
SELECT portfolio_id, dt, pct FROM daily
