-- Start of a new reader on every stored partition of the live topic; -2 is the earliest record.
SELECT p.topic, p."partition", coalesce(c.start_offset, -2) AS start_offset
FROM (SELECT DISTINCT topic, "partition" FROM feed_records WHERE topic = 'md.trades') p
LEFT JOIN (SELECT topic, "partition", arg_max(committed_offset, (committed_at, committed_offset)) AS start_offset
           FROM group_offsets WHERE group_id = 'ingest-spark' GROUP BY ALL) c USING (topic, "partition")
