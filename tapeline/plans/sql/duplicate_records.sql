-- Record identities stored more than once.
SELECT topic, "partition", "offset", count(*) AS copies FROM feed_records GROUP BY ALL HAVING count(*) > 1
