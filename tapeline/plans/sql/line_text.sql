-- Text of each landed line (landed_frames view) without one leading byte order mark (DuckDB).
WITH
rec AS (
    SELECT file_name, line_no, value,
           CASE WHEN starts_with(value, chr(65279)) THEN substr(value, 2) ELSE value END AS text
    FROM landed_frames
),
