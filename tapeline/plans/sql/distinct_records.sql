-- One row per stored record identity.
SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp", timestampType FROM feed_records
