-- include: _prices_holdings.cte
SELECT portfolio_id, symbol, dt, price, ret FROM rets
