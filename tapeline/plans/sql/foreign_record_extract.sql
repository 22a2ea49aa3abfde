-- Ad-hoc records sent as JSON onto the trade topic.
SELECT DISTINCT topic, "partition", "offset", try(decode(key)) AS msg_key,
       json_extract_string(doc, '$.Type') AS "Type", json_extract_string(doc, '$.Name') AS "Name",
       json_extract_string(doc, '$.Location') AS "Location", json_extract_string(doc, '$.Event') AS "Event"
FROM routed
WHERE route = 'foreign' AND (json_exists(doc, '$.Type') OR json_exists(doc, '$.Name')
                             OR json_exists(doc, '$.Location') OR json_exists(doc, '$.Event'))
