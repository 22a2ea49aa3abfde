-- One-minute bars per watched symbol; open and close by trade time, then identity.
SELECT symbol, epoch_ms(t // 60000 * 60000) AT TIME ZONE 'UTC' AS minute,
       arg_min(price, (t, topic, "partition", "offset", pos)) AS open,
       max(price) AS high, min(price) AS low,
       arg_max(price, (t, topic, "partition", "offset", pos)) AS close,
       sum(volume) AS volume,
       CASE WHEN sum(volume) <> 0 THEN sum(price * volume) / sum(volume) END AS vwap,
       count(*) AS n_trades
FROM watched GROUP BY symbol, t // 60000
