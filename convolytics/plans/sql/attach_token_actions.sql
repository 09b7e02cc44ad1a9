, items AS (
    SELECT flush_id, count(*) AS n, arg_max(ts, (ts, seq, event_id)) AS last_ts
    FROM acc WHERE NOT (type = 'action' AND action_name = 'token_usage') GROUP BY flush_id
), usage AS (
    SELECT flush_id, max(ts) AS usage_ts,
        sum(COALESCE(prompt_tokens, 0))::BIGINT AS prompt_tokens, sum(COALESCE(completion_tokens, 0))::BIGINT AS completion_tokens,
        sum(COALESCE(total_tokens, 0))::BIGINT AS total_tokens, sum(COALESCE(embedding_tokens, 0))::BIGINT AS embedding_tokens
    FROM token_usage GROUP BY flush_id
)
SELECT u.flush_id, COALESCE(i.n, 0)::BIGINT AS item_count,
    (CASE WHEN COALESCE(i.n, 0) >= 2 THEN i.n - 1 ELSE COALESCE(i.n, 0) END)::BIGINT AS position,
    COALESCE(i.last_ts, u.usage_ts) AS ts, u.prompt_tokens, u.completion_tokens, u.total_tokens, u.embedding_tokens
FROM usage u LEFT JOIN items i USING (flush_id)
