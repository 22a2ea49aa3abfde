-- Ten symbols with the largest notional per UTC day.
SELECT day, rank, symbol, notional FROM (
    SELECT day, symbol, notional,
           (row_number() OVER (PARTITION BY day ORDER BY notional DESC, symbol ASC))::INTEGER AS rank
    FROM (SELECT symbol, CAST(epoch_ms(t) AS DATE) AS day, sum(price * volume) AS notional FROM valid GROUP BY ALL)
) WHERE rank <= 10
