-- standalone
SELECT COALESCE(agent_id, 'default') AS agent_id, conversation_id,
    sum(COALESCE(prompt_tokens, 0))::BIGINT AS prompt_tokens, sum(COALESCE(completion_tokens, 0))::BIGINT AS completion_tokens,
    sum(COALESCE(total_tokens, 0))::BIGINT AS total_tokens, sum(COALESCE(embedding_tokens, 0))::BIGINT AS embedding_tokens
FROM token_usage GROUP BY ALL
