-- include recursive: _prices_holdings.cte
, seq AS (SELECT portfolio_id, dt, pct, row_number() OVER (PARTITION BY portfolio_id ORDER BY dt) AS t FROM daily),
ew AS (
  SELECT portfolio_id, t, pct * pct AS v FROM seq WHERE t = 1
  UNION ALL
  SELECT s.portfolio_id, s.t, 0.94 * e.v + 0.06 * s.pct * s.pct
  FROM ew e JOIN seq s ON s.portfolio_id = e.portfolio_id AND s.t = e.t + 1),
past AS (
  SELECT portfolio_id, t, pct, quantile_cont(pct, 0.05) OVER w AS historical,
         avg(pct) OVER w - 1.6448536269514722 * stddev_samp(pct) OVER w AS normal
  FROM seq WINDOW w AS (PARTITION BY portfolio_id ORDER BY t ROWS BETWEEN 250 PRECEDING AND 1 PRECEDING)),
forecasts AS (
  SELECT r.portfolio_id, r.pct, r.historical, r.normal, -1.6448536269514722 * sqrt(ew.v) AS ewma
  FROM past r JOIN ew ON ew.portfolio_id = r.portfolio_id AND ew.t = r.t - 1 WHERE r.t > 250)
SELECT portfolio_id, model, count(*) AS days, count(*) FILTER (pct < v - 1e-9) AS exceptions,
       avg(CASE WHEN pct >= v THEN 0.05 * (pct - v) ELSE 0.95 * (v - pct) END) AS mean_loss
FROM (UNPIVOT forecasts ON historical, normal, ewma INTO NAME model VALUE v)
GROUP BY portfolio_id, model
