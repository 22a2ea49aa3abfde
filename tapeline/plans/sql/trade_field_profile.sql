-- Field names of trade objects, with their count and record times.
SELECT field, count(*) AS n_trades, min("timestamp") AS first_time, max("timestamp") AS last_time
FROM (SELECT DISTINCT topic, "partition", "offset", pos, "timestamp", unnest(json_keys(e)) AS field FROM flat
      WHERE json_type(e) = 'OBJECT')
GROUP BY field
