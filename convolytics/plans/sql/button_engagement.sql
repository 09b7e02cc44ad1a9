SELECT button_event, label, value, count(*)::BIGINT AS clicks,
    100.0 * count(*) / sum(count(*)) OVER (PARTITION BY button_event) AS share_pct,
    count(DISTINCT (agent_id, conversation_id))::BIGINT AS conversations
FROM clicks GROUP BY button_event, label, value
