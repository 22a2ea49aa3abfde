-- Minute bars per watched symbol with quiet minutes between its first and last bar filled.
SELECT symbol, epoch_ms(m) AT TIME ZONE 'UTC' AS minute,
       coalesce(open, last_close) AS open, coalesce(high, last_close) AS high,
       coalesce(low, last_close) AS low, coalesce(close, last_close) AS close,
       coalesce(volume, 0.0) AS volume, vwap, coalesce(n_trades, 0) AS n_trades, open IS NULL AS filled
FROM (
    SELECT g.symbol, g.m, b.open, b.high, b.low, b.close, b.volume, b.vwap, b.n_trades,
           last_value(b.close IGNORE NULLS) OVER (PARTITION BY g.symbol ORDER BY g.m ROWS UNBOUNDED PRECEDING) AS last_close
    FROM (SELECT symbol, unnest(generate_series(min(m), max(m), 60000)) AS m
          FROM (SELECT symbol, t // 60000 * 60000 AS m FROM watched) GROUP BY symbol) g
    LEFT JOIN (
        SELECT symbol, t // 60000 * 60000 AS m,
               arg_min(price, (t, topic, "partition", "offset", pos)) AS open,
               max(price) AS high, min(price) AS low,
               arg_max(price, (t, topic, "partition", "offset", pos)) AS close,
               sum(volume) AS volume,
               CASE WHEN sum(volume) <> 0 THEN sum(price * volume) / sum(volume) END AS vwap,
               count(*) AS n_trades
        FROM watched GROUP BY ALL
    ) b ON b.symbol = g.symbol AND b.m = g.m
)
