SELECT (ts AT TIME ZONE 'UTC')::DATE AS day, count(*)::BIGINT AS messages,
    count(DISTINCT (agent_id, conversation_id))::BIGINT AS conversations
FROM scoped_msgs GROUP BY ALL
