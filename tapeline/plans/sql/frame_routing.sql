-- Route of each text, its trade elements and their checks, after record_text or line_text.
obj AS (
    SELECT *,
           CASE WHEN text IS NOT NULL AND json_valid(text) AND json_type(text) = 'OBJECT'
                     AND NOT regexp_matches(text, '[:\[,]\s*[-+]?(NaN|Infinity)')
                THEN text END AS doc
    FROM rec
),
routed AS (
    SELECT *,
        CASE
            WHEN value IS NOT NULL AND text IS NULL THEN 'bad_encoding'
            WHEN value IS NULL OR regexp_full_match(text, '[ \t\n\r]*') THEN 'empty'
            WHEN doc IS NULL THEN 'malformed'
            WHEN coalesce(json_type(doc, '$.type') NOT IN ('VARCHAR', 'NULL'), false) THEN 'malformed'
            WHEN coalesce(json_type(doc, '$.data') NOT IN ('ARRAY', 'NULL'), false) THEN 'malformed'
            WHEN json_type(doc, '$.data') = 'ARRAY' AND NOT coalesce(list_bool_and([
                    json_type(e) = 'NULL' OR (
                        json_type(e) = 'OBJECT'
                        AND coalesce(json_type(e, '$.p') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'), true)
                        AND coalesce(json_type(e, '$.v') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'), true)
                        AND coalesce(json_type(e, '$.t') IN ('NULL', 'BIGINT') OR (json_type(e, '$.t') = 'UBIGINT'
                            AND try_cast(json_extract_string(e, '$.t') AS BIGINT) IS NOT NULL), true)
                        AND coalesce(json_type(e, '$.s') IN ('NULL', 'VARCHAR'), true)
                        AND coalesce(json_type(e, '$.c') = 'NULL' OR (json_type(e, '$.c') = 'ARRAY'
                            AND coalesce(list_bool_and([json_type(x) IN ('VARCHAR', 'NULL')
                                                        FOR x IN json_extract(e, '$.c[*]')]), true)), true))
                    FOR e IN json_extract(doc, '$.data[*]')]), true) THEN 'malformed'
            WHEN json_type(doc, '$.type') IS NULL OR json_type(doc, '$.type') = 'NULL' THEN 'foreign'
            WHEN json_extract_string(doc, '$.type') <> 'trade' THEN 'control'
            WHEN json_type(doc, '$.data') IS NULL OR json_type(doc, '$.data') = 'NULL' THEN 'missing_data'
            ELSE 'trade'
        END AS route
    FROM obj
),
frames AS (
    SELECT *, json_extract(doc, '$.data[*]') AS elements FROM routed WHERE route = 'trade'
),
flat AS (
    SELECT * EXCLUDE (i, elements), i::INTEGER AS pos, elements[i + 1] AS e
    FROM (SELECT *, unnest(range(len(elements))) AS i FROM frames)
),
checked AS (
    SELECT * EXCLUDE (e),
           CASE WHEN json_type(e, '$.c') = 'ARRAY' THEN json_extract_string(e, '$.c[*]') END AS c,
           json_extract_string(e, '$.p')::DOUBLE AS p,
           json_extract_string(e, '$.s') AS s,
           json_extract_string(e, '$.t')::BIGINT AS t,
           json_extract_string(e, '$.v')::DOUBLE AS v
    FROM flat
),
validated AS (
    SELECT *,
        CASE
            WHEN p IS NULL THEN 'missing_p'
            WHEN s IS NULL THEN 'missing_s'
            WHEN t IS NULL THEN 'missing_t'
            WHEN v IS NULL THEN 'missing_v'
            WHEN t < 0 OR t > 253402300799999 THEN 't_out_of_range'
        END AS reject_reason
    FROM checked
),
