WITH h AS (SELECT DISTINCT portfolio_id, symbol, weight FROM portfolio_weights)
SELECT portfolio_id, count(*) AS holdings,
       count(*) FILTER (WHERE weight IS NULL) AS null_weights,
       count(*) FILTER (WHERE weight < 0) AS negative_weights,
       CAST(sum(CAST(CAST(weight AS VARCHAR) AS DECIMAL(38,18))) AS DOUBLE) AS weight_sum,
       coalesce(abs(sum(CAST(CAST(weight AS VARCHAR) AS DECIMAL(38,18))) - 1) <= 0.000001, false) AS sums_to_one,
       count(*) FILTER (WHERE symbol NOT IN (SELECT DISTINCT symbol FROM daily_prices)) AS unpriced
FROM h GROUP BY portfolio_id
