-- Exact timestamp of each flattened trade's epoch milliseconds, null when out of range.
SELECT topic, "partition", "offset", pos, t,
       CASE WHEN t BETWEEN 0 AND 253402300799999 THEN epoch_ms(t) AT TIME ZONE 'UTC' END AS event_time
FROM checked
