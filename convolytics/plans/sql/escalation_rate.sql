, esc AS (
    SELECT DISTINCT agent_id, conversation_id FROM acc
    WHERE type = 'action' AND action_name IN ('fallback_to_human', 'open_ticket', 'ticket', 'contact_human')
)
SELECT count(*)::BIGINT AS conversations, count(e.agent_id)::BIGINT AS escalated,
    CASE WHEN count(*) > 0 THEN 100.0 * count(e.agent_id) / count(*) END AS rate_pct
FROM scope s LEFT JOIN esc e USING (agent_id, conversation_id)
