-- Trade frames with the trade fields as parallel arrays.
SELECT topic, "partition", "offset", json_extract_string(doc, '$.type') AS frame_type,
       [CASE WHEN json_type(e, '$.c') = 'ARRAY' THEN json_extract_string(e, '$.c[*]') END FOR e IN elements] AS c,
       [json_extract_string(e, '$.p')::DOUBLE FOR e IN elements] AS p,
       [json_extract_string(e, '$.s') FOR e IN elements] AS s,
       [json_extract_string(e, '$.t')::BIGINT FOR e IN elements] AS t,
       [json_extract_string(e, '$.v')::DOUBLE FOR e IN elements] AS v
FROM frames
