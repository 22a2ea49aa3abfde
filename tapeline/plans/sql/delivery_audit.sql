-- Audit row of relaying all landed lines in one batch.
SELECT 0::BIGINT AS batch_id, count(*) AS n_rows, sum(octet_length(encode(value)))::BIGINT AS n_bytes,
       'ok' AS status, NULL::VARCHAR AS error
FROM landed_frames
