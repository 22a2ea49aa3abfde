-- Daily volume and volume-weighted price per watched symbol.
SELECT symbol, (event_time AT TIME ZONE 'UTC')::DATE AS day,
       CASE WHEN sum(volume) <> 0 THEN sum(price * volume) / sum(volume) END AS vwap, sum(volume) AS total_volume
FROM watched GROUP BY ALL
