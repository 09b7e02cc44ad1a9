SELECT CASE WHEN json_valid(metadata) AND json_type(metadata) = 'OBJECT' THEN json_extract_string(metadata, '$.page') END AS page,
    count(*) FILTER (WHERE was_initialized)::BIGINT AS initialised,
    count(*) FILTER (WHERE was_initialized AND is_used)::BIGINT AS interactions,
    (count(*) FILTER (WHERE was_initialized) - count(*) FILTER (WHERE was_initialized AND is_used))::BIGINT AS abandoned,
    CASE WHEN count(*) FILTER (WHERE was_initialized) > 0
        THEN 100.0 * count(*) FILTER (WHERE was_initialized AND is_used) / count(*) FILTER (WHERE was_initialized) END AS rate_pct
FROM store WHERE environment = 'production' AND NOT is_deleted GROUP BY ALL
