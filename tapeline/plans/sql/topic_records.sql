-- Every stored record row.
SELECT key, value, topic, "partition", "offset", "timestamp", timestampType FROM feed_records
