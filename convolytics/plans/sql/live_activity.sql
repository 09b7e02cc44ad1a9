, prod AS (SELECT * FROM validated WHERE reject_reason IS NULL AND environment = 'production')
SELECT timezone('UTC', time_bucket(INTERVAL 1 HOUR, ts AT TIME ZONE 'UTC')) AS window_start, timezone('UTC', time_bucket(INTERVAL 1 HOUR, ts AT TIME ZONE 'UTC') + INTERVAL 1 HOUR) AS window_end,
    sum(CASE WHEN type IN ('question', 'answer') THEN 1 WHEN type = 'full' THEN 2 ELSE 0 END)::BIGINT AS messages,
    count(*) FILTER (WHERE type = 'action' AND action_name <> 'token_usage')::BIGINT AS tool_calls,
    count(DISTINCT (agent_id, conversation_id))::BIGINT AS active_conversations
FROM prod GROUP BY ALL
