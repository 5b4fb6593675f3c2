SELECT symbol, dt, open, high, low, close, adj_close, volume, fetched_at
FROM (SELECT *, row_number() OVER (PARTITION BY symbol, dt ORDER BY fetched_at DESC) AS rn FROM daily_prices)
WHERE rn = 1
