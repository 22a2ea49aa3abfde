-- Records at or after the ingest-spark group's latest commit; earliest where it never committed.
SELECT r.key, r.value, r.topic, r."partition", r."offset", r."timestamp", r.timestampType
FROM feed_records r
LEFT JOIN (SELECT topic, "partition", arg_max(committed_offset, (committed_at, committed_offset)) AS start_offset
           FROM group_offsets WHERE group_id = 'ingest-spark' GROUP BY ALL) s
  ON s.topic = r.topic AND s."partition" = r."partition"
WHERE s.start_offset IS NULL OR r."offset" >= s.start_offset
