-- Per partition: offset range, distinct records, rows and record time range.
SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset,
       count(DISTINCT "offset") AS n_records, count(*) AS n_rows,
       min("timestamp") AS first_time, max("timestamp") AS last_time
FROM feed_records GROUP BY ALL
