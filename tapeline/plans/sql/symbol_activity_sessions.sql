-- Activity sessions of each watched symbol, split by gaps over five minutes.
SELECT symbol, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS n_trades, sum(volume) AS total_volume
FROM (SELECT *, sum(CASE WHEN prev IS NULL OR t - prev > 300000 THEN 1 ELSE 0 END)
                   OVER (PARTITION BY symbol ORDER BY t ROWS UNBOUNDED PRECEDING) AS session
      FROM (SELECT *, lag(t) OVER (PARTITION BY symbol ORDER BY t) AS prev FROM watched))
GROUP BY symbol, session
