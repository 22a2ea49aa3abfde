-- Trade frames whose non-null trade times run backwards between neighbours.
SELECT DISTINCT topic, "partition", "offset", n_elements, len(drops)::INTEGER AS n_reversals,
       list_max([d FOR d IN drops IF d IS NOT NULL]) AS max_backstep_ms
FROM (
    SELECT topic, "partition", "offset", len(elements)::INTEGER AS n_elements,
           [try_cast(ts[i]::HUGEINT - ts[i + 1] AS BIGINT) FOR i IN range(1, len(ts)) IF ts[i + 1] < ts[i]] AS drops
    FROM (SELECT *, [json_extract_string(e, '$.t')::BIGINT FOR e IN elements
                     IF json_extract_string(e, '$.t') IS NOT NULL] AS ts FROM frames)
)
WHERE len(drops) > 0
