, all_pairs AS (
    SELECT * FROM (
        SELECT *, lag(sender) OVER w AS prev_sender, lag(ts) OVER w AS prev_ts
        FROM msgs WINDOW w AS (PARTITION BY agent_id, conversation_id ORDER BY ts, seq, event_id, part)
    ) WHERE sender = 'agent' AND prev_sender = 'end_user'
), tk AS (
    SELECT event_id, producer_id, agent_id, conversation_id, ts, seq,
        CASE WHEN json_type(metadata, '$.total_tokens') IN ('BIGINT', 'UBIGINT') THEN json_extract(metadata, '$.total_tokens')::BIGINT ELSE 0 END AS t,
        CASE WHEN json_type(metadata, '$.prompt_tokens') IN ('BIGINT', 'UBIGINT') THEN json_extract(metadata, '$.prompt_tokens')::BIGINT ELSE 0 END AS p,
        CASE WHEN json_type(metadata, '$.completion_tokens') IN ('BIGINT', 'UBIGINT') THEN json_extract(metadata, '$.completion_tokens')::BIGINT ELSE 0 END AS c,
        CASE WHEN json_type(metadata, '$.embedding_tokens') IN ('BIGINT', 'UBIGINT') THEN json_extract(metadata, '$.embedding_tokens')::BIGINT ELSE 0 END AS e
    FROM acc WHERE type = 'action' AND action_name = 'token_usage'
), deltas AS (
    SELECT agent_id, conversation_id,
        CASE WHEN lag(event_id) OVER w IS NULL OR p < lag(p) OVER w OR c < lag(c) OVER w OR t < lag(t) OVER w OR e < lag(e) OVER w
            THEN t ELSE t - lag(t) OVER w END AS dt
    FROM tk WINDOW w AS (PARTITION BY producer_id ORDER BY ts, seq, event_id)
), counts AS (
    SELECT agent_id, conversation_id,
        sum(CASE WHEN type IN ('question', 'answer') THEN 1 WHEN type = 'full' THEN 2 ELSE 0 END)::BIGINT AS messages,
        count(*) FILTER (WHERE type = 'action' AND action_name <> 'token_usage')::BIGINT AS actions,
        count(*) FILTER (WHERE type = 'button')::BIGINT AS buttons, max(ts) AS last_ts
    FROM acc GROUP BY ALL
), resp AS (
    SELECT agent_id, conversation_id, count(*)::BIGINT AS pairs, avg(epoch_us(ts) - epoch_us(prev_ts)) / 1e6 AS mean_response_seconds
    FROM all_pairs GROUP BY ALL
), tok AS (SELECT agent_id, conversation_id, sum(dt)::BIGINT AS total_tokens FROM deltas GROUP BY ALL)
SELECT c.agent_id, c.conversation_id, c.messages, c.actions, c.buttons, c.last_ts, COALESCE(r.pairs, 0)::BIGINT AS pairs,
    r.mean_response_seconds, COALESCE(t.total_tokens, 0)::BIGINT AS total_tokens
FROM counts c LEFT JOIN resp r USING (agent_id, conversation_id) LEFT JOIN tok t USING (agent_id, conversation_id)
