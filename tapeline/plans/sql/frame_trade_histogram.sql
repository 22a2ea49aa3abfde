-- Trade frames per topic and number of elements.
SELECT topic, n_elements, count(*) AS n_frames
FROM (SELECT DISTINCT topic, "partition", "offset", len(elements)::INTEGER AS n_elements FROM frames)
GROUP BY ALL
