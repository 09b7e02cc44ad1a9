-- standalone
SELECT usage_id,
    sum(COALESCE(prompt_tokens, 0)) OVER w::BIGINT AS prompt_tokens, sum(COALESCE(completion_tokens, 0)) OVER w::BIGINT AS completion_tokens,
    sum(COALESCE(total_tokens, 0)) OVER w::BIGINT AS total_tokens, sum(COALESCE(embedding_tokens, 0)) OVER w::BIGINT AS embedding_tokens
FROM token_usage
WINDOW w AS (PARTITION BY COALESCE(agent_id, 'default'), conversation_id, flush_id ORDER BY ts, seq, usage_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
