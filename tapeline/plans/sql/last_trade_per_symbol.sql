-- Latest valid trade of each symbol by trade time, ties by greatest identity.
SELECT symbol,
       arg_max(event_time, (t, topic, "partition", "offset", pos)) AS event_time,
       arg_max(price, (t, topic, "partition", "offset", pos)) AS price,
       arg_max(volume, (t, topic, "partition", "offset", pos)) AS volume,
       arg_max(topic, (t, topic, "partition", "offset", pos)) AS topic,
       arg_max("partition", (t, topic, "partition", "offset", pos)) AS "partition",
       arg_max("offset", (t, topic, "partition", "offset", pos)) AS "offset",
       arg_max(pos, (t, topic, "partition", "offset", pos)) AS pos
FROM valid GROUP BY symbol
