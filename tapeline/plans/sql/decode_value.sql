-- Record columns with the UTF-8 text of the value.
SELECT key, value, topic, "partition", "offset", "timestamp", timestampType, text FROM rec
