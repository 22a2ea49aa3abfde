-- Watched trades and volume per symbol and UTC minute.
SELECT symbol, epoch_ms(t // 60000 * 60000) AT TIME ZONE 'UTC' AS minute, count(*) AS n_trades, sum(volume) AS total_volume
FROM watched GROUP BY ALL
