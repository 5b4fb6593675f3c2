SELECT symbol, dt, CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END AS adj_close
FROM (SELECT symbol, dt, adj_close,
             row_number() OVER (PARTITION BY symbol, dt ORDER BY fetched_at DESC) AS rn
      FROM daily_prices
      WHERE dt >= DATE '2020-01-01' AND symbol IN (SELECT symbol FROM portfolio_weights))
WHERE rn = 1
