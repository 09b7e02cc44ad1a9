-- standalone
SELECT file_id, event_id, filename, mime_type, mode,
    CASE WHEN data_b64 IS NULL THEN NULL WHEN length(data_b64) <= 100 THEN data_b64
        ELSE left(data_b64, 100) || '... [truncated, total length: ' || length(data_b64)::VARCHAR || ']' END AS data_preview,
    COALESCE(length(data_b64), octet_length(data))::BIGINT AS data_length
FROM attachment_files
