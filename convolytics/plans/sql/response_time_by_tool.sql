, answers AS (
    SELECT agent_id, conversation_id, (prev_ts, prev_seq, prev_event_id) AS asked, (ts, seq, event_id) AS answered, epoch_us(ts) - epoch_us(prev_ts) AS gap
    FROM (
        SELECT *, lag(sender) OVER w AS prev_sender, lag(ts) OVER w AS prev_ts, lag(seq) OVER w AS prev_seq, lag(event_id) OVER w AS prev_event_id
        FROM scoped_msgs WINDOW w AS (PARTITION BY agent_id, conversation_id ORDER BY ts, seq, event_id, part)
    ) WHERE sender = 'agent' AND prev_sender = 'end_user'
), used AS (
    SELECT DISTINCT a.agent_id, a.conversation_id, a.answered, a.gap, c.action_name
    FROM answers a LEFT JOIN scoped_calls c
        ON c.agent_id = a.agent_id AND c.conversation_id = a.conversation_id AND (c.ts, c.seq, c.event_id) > a.asked AND (c.ts, c.seq, c.event_id) < a.answered
)
SELECT action_name, count(*)::BIGINT AS answers, avg(gap) / 1e6 AS mean_response_seconds,
    CASE WHEN action_name IS NOT NULL THEN avg(gap) / 1e6 - (SELECT avg(gap) / 1e6 FROM used WHERE action_name IS NULL) END AS extra_seconds
FROM used GROUP BY action_name
