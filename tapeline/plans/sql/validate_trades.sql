-- Flattened trades with their reject reason.
SELECT topic, "partition", "offset", pos, s AS symbol, p AS price, v AS volume, t, c AS conditions, reject_reason
FROM validated
