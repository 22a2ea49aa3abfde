-- Stored rows per topic and route, as counted by the example stream handler.
SELECT topic, route, count(*) AS n_rows FROM routed GROUP BY ALL
