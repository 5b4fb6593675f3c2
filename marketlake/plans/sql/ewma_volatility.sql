-- include recursive: _prices_holdings.cte
, seq AS (SELECT portfolio_id, dt, pct, row_number() OVER (PARTITION BY portfolio_id ORDER BY dt) AS t FROM daily),
ew AS (
  SELECT portfolio_id, dt, t, pct * pct AS v FROM seq WHERE t = 1
  UNION ALL
  SELECT s.portfolio_id, s.dt, s.t, 0.94 * e.v + 0.06 * s.pct * s.pct
  FROM ew e JOIN seq s ON s.portfolio_id = e.portfolio_id AND s.t = e.t + 1)
SELECT portfolio_id, dt, sqrt(v) AS vol_pct, -1.6448536269514722 * sqrt(v) AS var_1d_pct FROM ew
