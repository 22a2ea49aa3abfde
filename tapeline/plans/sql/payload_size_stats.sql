-- Payload sizes per topic and route over distinct records.
SELECT topic, route, count(*) AS n_records, min(size) AS min_bytes, max(size) AS max_bytes,
       sum(size)::BIGINT AS total_bytes, avg(size) AS avg_bytes
FROM (SELECT DISTINCT topic, "partition", "offset", route, octet_length(value) AS size FROM routed)
GROUP BY ALL
