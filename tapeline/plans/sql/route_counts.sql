-- Stored rows and distinct records per topic and route.
SELECT topic, route, sum(n)::BIGINT AS n_rows, count(*) AS n_records
FROM (SELECT topic, "partition", "offset", route, count(*) AS n FROM routed GROUP BY ALL)
GROUP BY topic, route
