SELECT action_name, count(*)::BIGINT AS calls,
    count(*) FILTER (WHERE length(COALESCE(error_msg, error_message)) > 0)::BIGINT AS errors,
    100.0 * count(*) FILTER (WHERE length(COALESCE(error_msg, error_message)) > 0) / count(*) AS error_pct
FROM scoped_calls GROUP BY ALL
