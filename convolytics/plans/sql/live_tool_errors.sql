, calls AS (
    SELECT agent_id, action_name, COALESCE(length(COALESCE(error_msg, error_message)), 0) > 0 AS failed,
        unnest(range(0, 4)) AS quarter, timezone('UTC', time_bucket(INTERVAL 15 MINUTE, ts AT TIME ZONE 'UTC')) AS latest
    FROM validated WHERE reject_reason IS NULL AND environment = 'production' AND type = 'action' AND action_name <> 'token_usage'
)
SELECT latest - quarter * INTERVAL 15 MINUTE AS window_start, latest - quarter * INTERVAL 15 MINUTE + INTERVAL 1 HOUR AS window_end, agent_id, action_name,
    count(*)::BIGINT AS calls, count(*) FILTER (WHERE failed)::BIGINT AS errors, 100.0 * count(*) FILTER (WHERE failed) / count(*) AS error_pct
FROM calls GROUP BY ALL
