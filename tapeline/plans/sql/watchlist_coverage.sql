-- Trades of every distinct watched symbol, zero for silent ones.
SELECT w.symbol, count(v.symbol) AS n_trades, min(v.event_time) AS first_time, max(v.event_time) AS last_time,
       coalesce(sum(v.volume), 0.0) AS total_volume
FROM (SELECT DISTINCT symbol FROM watchlist WHERE symbol IS NOT NULL) w
LEFT JOIN valid v ON v.symbol = w.symbol
GROUP BY w.symbol
