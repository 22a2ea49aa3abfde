-- Backfilled trades per symbol and how many repeat a live trade in content.
SELECT b.symbol, count(*) AS n_backfill,
       count(*) FILTER (WHERE EXISTS (
           SELECT 1 FROM valid l WHERE l.topic = 'md.trades' AND l.symbol = b.symbol AND l.t = b.t
             AND l.price = b.price AND l.volume = b.volume)) AS n_matched
FROM valid b WHERE b.topic = 'md.trades.backfill' GROUP BY b.symbol
