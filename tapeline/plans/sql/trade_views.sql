-- Distinct valid trades and watched trades of the record archive.
valid AS (
    SELECT DISTINCT topic, "partition", "offset", pos, s AS symbol, p AS price, v AS volume, t,
           epoch_ms(t) AT TIME ZONE 'UTC' AS event_time, c AS conditions, "timestamp" AS record_time
    FROM validated
    WHERE reject_reason IS NULL
),
watched AS (
    SELECT * FROM valid
    WHERE symbol IN (SELECT symbol FROM watchlist WHERE symbol IS NOT NULL)
)
