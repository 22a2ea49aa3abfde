-- Traded symbols not on the watchlist.
SELECT symbol, count(*) AS n_trades, sum(volume) AS total_volume FROM valid
WHERE symbol NOT IN (SELECT symbol FROM watchlist WHERE symbol IS NOT NULL)
GROUP BY symbol
