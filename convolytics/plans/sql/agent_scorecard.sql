, per_key AS (
    SELECT s.agent_id, s.conversation_id,
        (SELECT count(*) FROM scoped_msgs m WHERE m.agent_id = s.agent_id AND m.conversation_id = s.conversation_id) AS msgs,
        EXISTS (SELECT 1 FROM acc a WHERE a.type = 'action' AND a.action_name IN ('fallback_to_human', 'open_ticket', 'ticket', 'contact_human')
            AND a.agent_id = s.agent_id AND a.conversation_id = s.conversation_id) AS escalated
    FROM scope s
), resp AS (
    SELECT agent_id, avg(epoch_us(ts) - epoch_us(prev_ts)) / 1e6 AS mean_response_seconds FROM pairs GROUP BY agent_id
), fb AS (
    SELECT agent_id, 100.0 * count(*) FILTER (WHERE sentiment = 'negative') / count(*) AS negative_feedback_pct
    FROM fb_ok f SEMI JOIN scope s USING (agent_id, conversation_id) WHERE source = 'customer' GROUP BY agent_id
)
SELECT p.agent_id, count(*)::BIGINT AS conversations, sum(msgs)::BIGINT AS messages, any_value(r.mean_response_seconds) AS mean_response_seconds,
    100.0 * count(*) FILTER (WHERE escalated) / count(*) AS escalation_pct, any_value(f.negative_feedback_pct) AS negative_feedback_pct
FROM per_key p LEFT JOIN resp r USING (agent_id) LEFT JOIN fb f USING (agent_id)
GROUP BY p.agent_id
