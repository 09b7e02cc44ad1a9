, k AS (
    SELECT s.agent_id,
        EXISTS (SELECT 1 FROM acc a WHERE a.type = 'action' AND a.action_name IN ('fallback_to_human', 'open_ticket', 'ticket', 'contact_human')
            AND a.agent_id = s.agent_id AND a.conversation_id = s.conversation_id) AS e,
        EXISTS (SELECT 1 FROM fb_ok f WHERE f.source = 'customer' AND f.sentiment = 'negative'
            AND f.agent_id = s.agent_id AND f.conversation_id = s.conversation_id) AS n
    FROM scope s
)
SELECT agent_id, count(*)::BIGINT AS conversations, count(*) FILTER (WHERE e)::BIGINT AS escalated,
    count(*) FILTER (WHERE n)::BIGINT AS negative_feedback, count(*) FILTER (WHERE NOT e AND NOT n)::BIGINT AS resolved,
    100.0 * count(*) FILTER (WHERE NOT e AND NOT n) / count(*) AS resolution_pct
FROM k GROUP BY agent_id
