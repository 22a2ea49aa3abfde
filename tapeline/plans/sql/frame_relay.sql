-- Every landed line as a keyless record.
SELECT file_name, line_no, NULL::BLOB AS key, encode(value) AS value FROM landed_frames
