-- include recursive: _prices_holdings.cte
, seq AS (SELECT portfolio_id, dt, pct, row_number() OVER (PARTITION BY portfolio_id ORDER BY dt) AS t FROM daily),
wealth AS (
  SELECT portfolio_id, t, 1.0 + pct / 100 AS w, greatest(1.0, 1.0 + pct / 100) AS peak FROM seq WHERE t = 1
  UNION ALL
  SELECT s.portfolio_id, s.t, e.w * (1 + s.pct / 100), greatest(e.peak, e.w * (1 + s.pct / 100))
  FROM wealth e JOIN seq s ON s.portfolio_id = e.portfolio_id AND s.t = e.t + 1),
dd AS (SELECT portfolio_id, min(w / peak - 1) AS mdd FROM wealth GROUP BY portfolio_id)
SELECT portfolio_id, count(*) AS n_obs, avg(pct) AS mean_pct,
       CASE WHEN count(*) >= 2 THEN stddev_samp(pct) END AS stdev_pct,
       CASE WHEN count(*) >= 2 THEN stddev_samp(pct) END * sqrt(252) AS annual_vol_pct,
       min(pct) AS min_pct, max(pct) AS max_pct,
       100 * least(any_value(dd.mdd), 0) AS max_drawdown_pct
FROM daily JOIN dd USING (portfolio_id) GROUP BY portfolio_id
