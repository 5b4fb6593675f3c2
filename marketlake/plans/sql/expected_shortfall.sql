-- include: _prices_holdings.cte
, v AS (SELECT portfolio_id, count(*) AS n_obs, quantile_cont(pct, 0.05) AS var_1d_pct FROM daily GROUP BY portfolio_id)
SELECT v.portfolio_id, v.n_obs, v.var_1d_pct,
       count(*) FILTER (WHERE d.pct <= v.var_1d_pct) AS n_tail,
       avg(d.pct) FILTER (WHERE d.pct <= v.var_1d_pct) AS es_1d_pct,
       avg(d.pct) FILTER (WHERE d.pct <= v.var_1d_pct) * sqrt(10) AS es_10d_pct
FROM daily d JOIN v USING (portfolio_id)
GROUP BY v.portfolio_id, v.n_obs, v.var_1d_pct
