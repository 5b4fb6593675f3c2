-- include: _prices_holdings.cte
SELECT portfolio_id, count(*) AS n_obs, avg(pct) AS mean_pct,
       CASE WHEN count(*) >= 2 THEN stddev_samp(pct) END AS stdev_pct,
       avg(pct) - 1.6448536269514722 * CASE WHEN count(*) >= 2 THEN stddev_samp(pct) END AS var_1d_pct,
       (avg(pct) - 1.6448536269514722 * CASE WHEN count(*) >= 2 THEN stddev_samp(pct) END) * sqrt(10) AS var_10d_pct
FROM daily GROUP BY portfolio_id
