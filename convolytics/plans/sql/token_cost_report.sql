, norm AS (
    SELECT u.usage_id, COALESCE(u.agent_id, 'default') AS agent_id, u.conversation_id, u.ts, u.model, n.prompt_tokens, n.completion_tokens, n.total_tokens, n.embedding_tokens
    FROM token_usage u JOIN (
        SELECT usage_id,
            COALESCE(prompt_tokens, CASE WHEN json_type(raw_usage, '$.prompt_tokens') IN ('BIGINT', 'UBIGINT') THEN json_extract(raw_usage, '$.prompt_tokens')::BIGINT END,
                CASE WHEN json_type(raw_usage, '$.input_tokens') IN ('BIGINT', 'UBIGINT') THEN json_extract(raw_usage, '$.input_tokens')::BIGINT END, 0) AS prompt_tokens,
            COALESCE(completion_tokens, CASE WHEN json_type(raw_usage, '$.completion_tokens') IN ('BIGINT', 'UBIGINT') THEN json_extract(raw_usage, '$.completion_tokens')::BIGINT END,
                CASE WHEN json_type(raw_usage, '$.output_tokens') IN ('BIGINT', 'UBIGINT') THEN json_extract(raw_usage, '$.output_tokens')::BIGINT END, 0) AS completion_tokens,
            COALESCE(total_tokens, CASE WHEN json_type(raw_usage, '$.total_tokens') IN ('BIGINT', 'UBIGINT') THEN json_extract(raw_usage, '$.total_tokens')::BIGINT END,
                CASE WHEN json_type(raw_usage, '$.input_tokens') IN ('BIGINT', 'UBIGINT') OR json_type(raw_usage, '$.output_tokens') IN ('BIGINT', 'UBIGINT')
                    THEN COALESCE(CASE WHEN json_type(raw_usage, '$.input_tokens') IN ('BIGINT', 'UBIGINT') THEN json_extract(raw_usage, '$.input_tokens')::BIGINT END, 0)
                       + COALESCE(CASE WHEN json_type(raw_usage, '$.output_tokens') IN ('BIGINT', 'UBIGINT') THEN json_extract(raw_usage, '$.output_tokens')::BIGINT END, 0) END, 0) AS total_tokens,
            COALESCE(embedding_tokens, 0) AS embedding_tokens
        FROM (SELECT *, CASE WHEN json_valid(raw_usage) THEN raw_usage END AS raw_ok FROM token_usage) t
    ) n USING (usage_id)
)
SELECT (n.ts AT TIME ZONE 'UTC')::DATE AS day, n.model,
    sum(n.prompt_tokens)::BIGINT AS prompt_tokens, sum(n.completion_tokens)::BIGINT AS completion_tokens,
    sum(n.total_tokens)::BIGINT AS total_tokens, sum(n.embedding_tokens)::BIGINT AS embedding_tokens,
    sum(n.prompt_tokens * p.prompt_price + n.completion_tokens * p.completion_price)::DECIMAL(38, 8) AS cost
FROM norm n SEMI JOIN scope s USING (agent_id, conversation_id) LEFT JOIN model_prices p ON p.model = n.model
GROUP BY ALL
