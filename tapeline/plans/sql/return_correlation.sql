-- Correlation of one-minute returns over the minutes that two symbols share, quiet ones included.
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS n_minutes,
       CASE WHEN min(a.r) < max(a.r) AND min(b.r) < max(b.r)
            THEN covar_pop(a.r, b.r) / (stddev_pop(a.r) * stddev_pop(b.r)) END AS correlation
FROM returns a JOIN returns b ON a.minute = b.minute AND a.symbol < b.symbol
GROUP BY ALL HAVING count(*) >= 2
