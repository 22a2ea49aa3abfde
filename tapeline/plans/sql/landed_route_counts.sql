-- Landed lines and files per route.
SELECT route, count(*) AS n_lines, count(DISTINCT file_name) AS n_files FROM routed GROUP BY route
