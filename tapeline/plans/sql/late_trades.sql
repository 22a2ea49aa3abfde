-- Valid trades logged more than a minute after they happened.
SELECT topic, "partition", "offset", pos, symbol, event_time, record_time,
       (epoch_us(record_time) // 1000 - t) AS delay_ms
FROM valid WHERE epoch_us(record_time) // 1000 - t > 60000
