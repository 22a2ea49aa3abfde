-- Per symbol and UTC day: count, volume, notional, price range, first and last time.
SELECT symbol, CAST(epoch_ms(t) AS DATE) AS day, count(*) AS n_trades, sum(volume) AS total_volume,
       sum(price * volume) AS notional, min(price) AS min_price, max(price) AS max_price,
       min(event_time) AS first_time, max(event_time) AS last_time
FROM valid GROUP BY ALL
