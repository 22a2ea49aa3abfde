-- Records that need attention, once each, with their route.
SELECT DISTINCT topic, "partition", "offset", key, value, "timestamp", route FROM routed
WHERE route IN ('bad_encoding', 'malformed', 'foreign', 'missing_data')
