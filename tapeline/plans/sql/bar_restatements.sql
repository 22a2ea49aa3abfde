-- Minute bars with backfilled trades: from live trades only, and from all trades.
SELECT symbol, epoch_ms(t // 60000 * 60000) AT TIME ZONE 'UTC' AS minute,
       arg_min(price, (t, topic, "partition", "offset", pos)) FILTER (topic = 'md.trades') AS old_open,
       max(price) FILTER (topic = 'md.trades') AS old_high, min(price) FILTER (topic = 'md.trades') AS old_low,
       arg_max(price, (t, topic, "partition", "offset", pos)) FILTER (topic = 'md.trades') AS old_close,
       sum(volume) FILTER (topic = 'md.trades') AS old_volume,
       sum(price * volume) FILTER (topic = 'md.trades') / nullif(sum(volume) FILTER (topic = 'md.trades'), 0) AS old_vwap,
       count(*) FILTER (topic = 'md.trades') AS old_n_trades,
       arg_min(price, (t, topic, "partition", "offset", pos)) AS new_open,
       max(price) AS new_high, min(price) AS new_low,
       arg_max(price, (t, topic, "partition", "offset", pos)) AS new_close,
       sum(volume) AS new_volume,
       sum(price * volume) / nullif(sum(volume), 0) AS new_vwap,
       count(*) AS new_n_trades
FROM watched GROUP BY symbol, t // 60000
HAVING bool_or(topic <> 'md.trades')
