, tk AS (
    SELECT event_id, producer_id, agent_id, conversation_id, ts, seq,
        CASE WHEN json_type(metadata, '$.prompt_tokens') IN ('BIGINT', 'UBIGINT') THEN json_extract(metadata, '$.prompt_tokens')::BIGINT ELSE 0 END AS p,
        CASE WHEN json_type(metadata, '$.completion_tokens') IN ('BIGINT', 'UBIGINT') THEN json_extract(metadata, '$.completion_tokens')::BIGINT ELSE 0 END AS c,
        CASE WHEN json_type(metadata, '$.total_tokens') IN ('BIGINT', 'UBIGINT') THEN json_extract(metadata, '$.total_tokens')::BIGINT ELSE 0 END AS t,
        CASE WHEN json_type(metadata, '$.embedding_tokens') IN ('BIGINT', 'UBIGINT') THEN json_extract(metadata, '$.embedding_tokens')::BIGINT ELSE 0 END AS e
    FROM acc WHERE type = 'action' AND action_name = 'token_usage'
), lagged AS (
    SELECT *, lag(p) OVER w AS pp, lag(c) OVER w AS pc, lag(t) OVER w AS pt, lag(e) OVER w AS pe, lag(event_id) OVER w AS prev_id
    FROM tk WINDOW w AS (PARTITION BY producer_id ORDER BY ts, seq, event_id)
), flagged AS (
    SELECT *, prev_id IS NULL OR p < pp OR c < pc OR t < pt OR e < pe AS restarted FROM lagged
)
SELECT event_id, producer_id, agent_id, conversation_id,
    CASE WHEN restarted THEN p ELSE p - pp END AS prompt_tokens,
    CASE WHEN restarted THEN c ELSE c - pc END AS completion_tokens,
    CASE WHEN restarted THEN t ELSE t - pt END AS total_tokens,
    CASE WHEN restarted THEN e ELSE e - pe END AS embedding_tokens,
    restarted
FROM flagged
