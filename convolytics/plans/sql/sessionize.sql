, ev AS (
    SELECT agent_id, conversation_id, ts, seq, event_id, type,
        CASE WHEN lag(ts) OVER w IS NULL OR epoch_us(ts) - epoch_us(lag(ts) OVER w) > 1800000000 THEN 1 ELSE 0 END AS start
    FROM acc WINDOW w AS (PARTITION BY agent_id, conversation_id ORDER BY ts, seq, event_id)
), numbered AS (
    SELECT *, sum(start) OVER (PARTITION BY agent_id, conversation_id ORDER BY ts, seq, event_id ROWS UNBOUNDED PRECEDING) - 1 AS visit_index FROM ev
)
SELECT agent_id, conversation_id, visit_index::INT AS visit_index, min(ts) AS visit_start, max(ts) AS visit_end, count(*)::BIGINT AS events,
    sum(CASE WHEN type IN ('question', 'answer') THEN 1 WHEN type = 'full' THEN 2 ELSE 0 END)::BIGINT AS messages
FROM numbered GROUP BY ALL
