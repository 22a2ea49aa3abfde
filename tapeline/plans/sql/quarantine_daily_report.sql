-- Distinct quarantined records and their keys per route and UTC day.
SELECT route, ("timestamp" AT TIME ZONE 'UTC')::DATE AS day, count(*) AS n_records, count(DISTINCT key) AS n_keys
FROM (SELECT DISTINCT topic, "partition", "offset", key, "timestamp", route FROM routed
      WHERE route IN ('bad_encoding', 'malformed', 'foreign', 'missing_data'))
GROUP BY ALL
