WITH px AS (
  SELECT symbol, dt, CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END AS adj_close
  FROM (SELECT symbol, dt, adj_close,
               row_number() OVER (PARTITION BY symbol, dt ORDER BY fetched_at DESC) AS rn
        FROM daily_prices WHERE dt >= DATE '2020-01-01')
  WHERE rn = 1),
f AS (SELECT symbol, dt, last_value(adj_close IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY dt
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS p FROM px),
r AS (SELECT symbol, CASE WHEN p IS NOT NULL AND prev IS NOT NULL AND prev <> 0 THEN 100 * (p / prev - 1) END AS pct
      FROM (SELECT *, lag(p) OVER (PARTITION BY symbol ORDER BY dt) AS prev FROM f))
SELECT symbol, count(pct) AS n_obs, quantile_cont(pct, 0.05) AS var_1d_pct,
       quantile_cont(pct, 0.05) * sqrt(10) AS var_10d_pct
FROM r WHERE pct IS NOT NULL GROUP BY symbol
