-- include: _prices_holdings.cte
SELECT portfolio_id, dt,
       map_from_entries(coalesce(list(struct_pack(k := symbol, v := price)) FILTER (WHERE price IS NOT NULL), [])) AS prices,
       map_from_entries(coalesce(list(struct_pack(k := symbol, v := ret)) FILTER (WHERE ret IS NOT NULL), [])) AS returns,
       100 * coalesce(sum(weight * ret), 0) AS portfolio_pct
FROM rets GROUP BY portfolio_id, dt
