-- Distance from each group's latest commit to the partition's end.
SELECT c.group_id, c.topic, c."partition", c.committed_offset, e.log_end_offset,
       e.log_end_offset - c.committed_offset AS lag
FROM (SELECT group_id, topic, "partition", arg_max(committed_offset, (committed_at, committed_offset)) AS committed_offset
      FROM group_offsets GROUP BY ALL) c
LEFT JOIN (SELECT topic, "partition", max("offset") + 1 AS log_end_offset FROM feed_records GROUP BY ALL) e
  ON e.topic = c.topic AND e."partition" = c."partition"
