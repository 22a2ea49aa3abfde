-- Valid trades of landed lines routed trade, identified by file, line and position.
SELECT file_name, line_no, pos, s AS symbol, p AS price, v AS volume,
       epoch_ms(t) AT TIME ZONE 'UTC' AS event_time, c AS conditions
FROM validated WHERE reject_reason IS NULL
