-- Runs of offsets missing inside each partition's stored range.
SELECT topic, "partition", prev + 1 AS gap_start, "offset" - 1 AS gap_end, "offset" - prev - 1 AS missing
FROM (SELECT topic, "partition", "offset",
             lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev
      FROM (SELECT DISTINCT topic, "partition", "offset" FROM feed_records))
WHERE "offset" - prev > 1
