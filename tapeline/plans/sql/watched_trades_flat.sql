-- Watched trades with UTC wall-clock time and comma-joined condition codes.
SELECT topic, "partition", "offset", pos, symbol, price, volume, epoch_ms(t) AS event_time,
       CASE WHEN conditions IS NOT NULL THEN array_to_string([coalesce(x, '') FOR x IN conditions], ',') END AS conditions
FROM watched
