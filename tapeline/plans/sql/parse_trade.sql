-- Bare trade objects among foreign records, fields taken by name.
SELECT topic, "partition", "offset",
       CASE WHEN json_type(doc, '$.c') = 'ARRAY' THEN json_extract_string(doc, '$.c[*]') END AS conditions,
       CASE WHEN json_type(doc, '$.p') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract_string(doc, '$.p')::DOUBLE END AS price,
       json_extract_string(doc, '$.s') AS symbol,
       CASE WHEN json_type(doc, '$.t') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(doc, '$.t') AS BIGINT) END AS t,
       CASE WHEN json_type(doc, '$.v') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract_string(doc, '$.v')::DOUBLE END AS volume
FROM routed
WHERE route = 'foreign' AND (json_exists(doc, '$.c') OR json_exists(doc, '$.p') OR json_exists(doc, '$.s')
                             OR json_exists(doc, '$.t') OR json_exists(doc, '$.v'))
