-- Distinct valid trades of every symbol.
SELECT topic, "partition", "offset", pos, symbol, price, volume, event_time, conditions FROM valid
