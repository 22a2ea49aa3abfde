-- Valid trades of watched symbols, replayed copies included.
SELECT topic, "partition", "offset", pos, s AS symbol, p AS price, v AS volume,
       epoch_ms(t) AT TIME ZONE 'UTC' AS event_time, c AS conditions
FROM validated
WHERE reject_reason IS NULL AND s IN (SELECT symbol FROM watchlist WHERE symbol IS NOT NULL)
