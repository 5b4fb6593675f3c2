-- include: _prices_holdings.cte
, ranked AS (
  SELECT portfolio_id, dt, row_number() OVER (PARTITION BY portfolio_id ORDER BY pct, dt) - 1 AS rk,
         count(*) OVER (PARTITION BY portfolio_id) AS n
  FROM daily),
var_days AS (
  SELECT portfolio_id, dt,
         CASE WHEN rk = floor((n - 1) * 0.05) THEN 1 - ((n - 1) * 0.05 - floor((n - 1) * 0.05))
              WHEN rk = floor((n - 1) * 0.05) + 1 THEN (n - 1) * 0.05 - floor((n - 1) * 0.05) END AS w
  FROM ranked),
parts AS (
  SELECT r.portfolio_id, r.symbol, sum(v.w * 100 * coalesce(r.weight * r.ret, 0)) AS c
  FROM rets r JOIN var_days v ON v.portfolio_id = r.portfolio_id AND v.dt = r.dt
  WHERE v.w IS NOT NULL
  GROUP BY r.portfolio_id, r.symbol)
SELECT hp.portfolio_id, hp.symbol, hp.weight, coalesce(parts.c, 0) AS contribution_1d_pct,
       coalesce(parts.c, 0) * sqrt(10) AS contribution_10d_pct
FROM hp LEFT JOIN parts USING (portfolio_id, symbol)
