-- Rejected trade identities per symbol and reason.
SELECT symbol, reject_reason, count(*) AS n_trades FROM (
    SELECT DISTINCT topic, "partition", "offset", pos, s AS symbol, reject_reason
    FROM validated WHERE reject_reason IS NOT NULL)
GROUP BY ALL
