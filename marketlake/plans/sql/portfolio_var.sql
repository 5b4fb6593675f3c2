-- include: _prices_holdings.cte
SELECT portfolio_id, count(*) AS n_obs,
       quantile_cont(pct, 0.05) AS var_1d_pct,
       quantile_cont(pct, 0.05) * sqrt(10) AS var_10d_pct
FROM daily GROUP BY portfolio_id
