SELECT action_name, min(ts) AS first_seen, count(*)::BIGINT AS calls,
    count(DISTINCT (agent_id, conversation_id))::BIGINT AS conversations, NULL::VARCHAR AS display_name
FROM scoped_calls GROUP BY action_name
