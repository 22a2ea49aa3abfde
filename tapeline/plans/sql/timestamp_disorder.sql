-- Per partition, backwards record times in offset order.
SELECT topic, "partition", count(*) AS n_records,
       count(*) FILTER (WHERE prev > us) AS n_backsteps,
       coalesce(max(prev - us) FILTER (WHERE prev > us), 0) AS max_backstep_us
FROM (SELECT topic, "partition", epoch_us("timestamp") AS us,
             lag(epoch_us("timestamp")) OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev
      FROM (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM feed_records))
GROUP BY ALL
