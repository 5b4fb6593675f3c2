-- include: _prices_holdings.cte
SELECT portfolio_id, dt, var_1d_pct, var_1d_pct * sqrt(10) AS var_10d_pct
FROM (SELECT portfolio_id, dt,
             row_number() OVER w AS n,
             quantile_cont(pct, 0.05) OVER (w ROWS BETWEEN 249 PRECEDING AND CURRENT ROW) AS var_1d_pct
      FROM daily WINDOW w AS (PARTITION BY portfolio_id ORDER BY dt))
WHERE n >= 250
