WITH r AS (SELECT DISTINCT * FROM daily_prices),
latest AS (
  SELECT symbol, dt, adj_close AS adj
  FROM (SELECT symbol, dt, adj_close,
               row_number() OVER (PARTITION BY symbol, dt ORDER BY fetched_at DESC) AS rn FROM r)
  WHERE rn = 1),
d AS (
  SELECT symbol, dt, count(DISTINCT fetched_at) AS nf FROM r GROUP BY symbol, dt)
SELECT d.symbol, min(d.dt) AS first_dt, max(d.dt) AS last_dt, count(*) AS days,
       any_value(f.fetches) AS fetches,
       count(*) FILTER (WHERE nf > 1) AS refetched_days,
       count(*) FILTER (WHERE l.adj IS NULL OR isnan(l.adj)) AS missing_adj
FROM d JOIN latest l USING (symbol, dt)
       JOIN (SELECT symbol, count(DISTINCT fetched_at) AS fetches FROM r GROUP BY symbol) f USING (symbol)
GROUP BY d.symbol
