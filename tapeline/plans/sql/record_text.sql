-- Text of each stored record (feed_records view), the start of the routing statements (DuckDB).
WITH
rec AS (
    SELECT key, value, topic, "partition", "offset", "timestamp", timestampType,
           CASE WHEN value IS NOT NULL THEN try(decode(value)) END AS text
    FROM feed_records
),
