WITH r AS (SELECT DISTINCT symbol, dt, fetched_at, adj_close, high, low FROM daily_prices)
SELECT symbol, dt, fetched_at, 'missing_adj_close' AS reason, adj_close, high, low FROM r WHERE adj_close IS NULL
UNION ALL
SELECT symbol, dt, fetched_at, 'nan_adj_close', adj_close, high, low FROM r WHERE isnan(adj_close)
UNION ALL
SELECT symbol, dt, fetched_at, 'nonpositive_adj_close', adj_close, high, low FROM r WHERE NOT isnan(adj_close) AND adj_close <= 0
UNION ALL
SELECT symbol, dt, fetched_at, 'high_below_low', adj_close, high, low FROM r WHERE high < low
