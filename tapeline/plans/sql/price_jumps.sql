-- Watched trades moving more than five percent from the symbol's previous trade.
SELECT topic, "partition", "offset", pos, symbol, event_time, price, prev_price, (price - prev_price) / prev_price AS change_ratio
FROM (SELECT *, lag(price) OVER (PARTITION BY symbol ORDER BY t, topic, "partition", "offset", pos) AS prev_price FROM watched)
WHERE prev_price > 0 AND abs(price - prev_price) > 0.05 * prev_price
