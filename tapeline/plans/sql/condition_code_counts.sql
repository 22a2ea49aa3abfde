-- Occurrences of each condition code, trades and symbols carrying it.
SELECT code, count(*) AS n_occurrences,
       count(DISTINCT (topic, "partition", "offset", pos)) AS n_trades,
       count(DISTINCT symbol) AS n_symbols
FROM (SELECT topic, "partition", "offset", pos, symbol, unnest(conditions) AS code
      FROM valid WHERE len(conditions) > 0)
GROUP BY code
