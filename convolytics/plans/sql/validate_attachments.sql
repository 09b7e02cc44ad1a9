, reasons AS (
    SELECT event_id, position, CASE
        WHEN lower(mode) IS NULL OR lower(mode) NOT IN ('base64', 'form_data', 'form-data') THEN 'invalid_mode'
        WHEN lower(mode) = 'base64' AND (filename IS NULL OR regexp_full_match(filename, '[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*')) THEN 'missing_filename'
        WHEN lower(mode) = 'base64' AND (mime_type IS NULL OR regexp_full_match(mime_type, '[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*')) THEN 'missing_mime_type'
        WHEN lower(mode) = 'base64' AND (data_b64 IS NULL OR NOT regexp_full_match(data_b64, '([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?')) THEN 'invalid_base64'
        WHEN lower(mode) <> 'base64' AND data IS NULL THEN 'missing_data'
        WHEN lower(mode) <> 'base64' AND data_b64 IS NOT NULL THEN 'text_in_form_mode'
    END AS reason
    FROM attachment_files
), per_event AS (
    SELECT event_id, count(*)::BIGINT AS file_count, arg_min(reason, position) FILTER (WHERE reason IS NOT NULL) AS reject_reason
    FROM reasons GROUP BY event_id
)
SELECT event_id, file_count, reject_reason IS NULL AS valid, reject_reason FROM per_event
UNION ALL
SELECT event_id, 0::BIGINT, false, 'empty_list' FROM acc a
WHERE a.type = 'attachments' AND NOT EXISTS (SELECT 1 FROM attachment_files f WHERE f.event_id = a.event_id)
