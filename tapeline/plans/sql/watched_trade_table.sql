-- Distinct valid trades of watched symbols.
SELECT topic, "partition", "offset", pos, symbol, price, volume, event_time, conditions FROM watched
