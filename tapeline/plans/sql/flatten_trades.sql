-- One row per trade element of every record routed trade.
SELECT topic, "partition", "offset", pos, c, p, s, t, v FROM checked
