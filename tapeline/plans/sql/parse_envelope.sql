-- Each record's frame type and typed trades, or its text when malformed.
SELECT topic, "partition", "offset",
       CASE WHEN route IN ('trade', 'control', 'foreign', 'missing_data')
            THEN json_extract_string(doc, '$.type') END AS frame_type,
       CASE WHEN route IN ('trade', 'control', 'foreign', 'missing_data') AND json_type(doc, '$.data') = 'ARRAY'
            THEN [CASE WHEN json_type(e) = 'NULL' THEN NULL ELSE {
                      'c': CASE WHEN json_type(e, '$.c') = 'ARRAY' THEN json_extract_string(e, '$.c[*]') END,
                      'p': json_extract_string(e, '$.p')::DOUBLE,
                      's': json_extract_string(e, '$.s'),
                      't': json_extract_string(e, '$.t')::BIGINT,
                      'v': json_extract_string(e, '$.v')::DOUBLE} END
                  FOR e IN json_extract(doc, '$.data[*]')] END AS trades,
       CASE WHEN route = 'malformed' THEN text END AS corrupt_text
FROM routed
