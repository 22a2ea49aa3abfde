-- Route of every stored record row.
SELECT topic, "partition", "offset", route FROM routed
