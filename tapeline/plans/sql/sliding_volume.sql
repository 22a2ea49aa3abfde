-- Five-minute volume per watched symbol sliding by one minute.
SELECT symbol, epoch_ms(ws) AT TIME ZONE 'UTC' AS window_start, epoch_ms(ws + 300000) AT TIME ZONE 'UTC' AS window_end,
       count(*) AS n_trades, sum(volume) AS total_volume
FROM (SELECT symbol, volume, unnest([t // 60000 * 60000 - k * 60000 FOR k IN range(5)]) AS ws FROM watched)
GROUP BY symbol, ws
