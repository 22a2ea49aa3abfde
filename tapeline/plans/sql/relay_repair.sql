-- Landed lines beyond the number of equal keyless records on the live topic.
SELECT file_name, line_no, value FROM (
    SELECT file_name, line_no, encode(value) AS value,
           row_number() OVER (PARTITION BY value ORDER BY file_name, line_no) AS n
    FROM landed_frames
) LEFT JOIN (
    SELECT value, count(*) AS sent
    FROM (SELECT DISTINCT "partition", "offset", value FROM feed_records
          WHERE topic = 'md.trades' AND key IS NULL AND value IS NOT NULL)
    GROUP BY value
) USING (value)
WHERE n > coalesce(sent, 0)
