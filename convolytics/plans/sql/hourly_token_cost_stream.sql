-- standalone
WITH n AS (
    SELECT ts, model,
        COALESCE(prompt_tokens, CASE WHEN json_valid(raw_usage) AND json_type(raw_usage, '$.prompt_tokens') IN ('BIGINT', 'UBIGINT') THEN json_extract(raw_usage, '$.prompt_tokens')::BIGINT END,
            CASE WHEN json_valid(raw_usage) AND json_type(raw_usage, '$.input_tokens') IN ('BIGINT', 'UBIGINT') THEN json_extract(raw_usage, '$.input_tokens')::BIGINT END, 0) AS p,
        COALESCE(completion_tokens, CASE WHEN json_valid(raw_usage) AND json_type(raw_usage, '$.completion_tokens') IN ('BIGINT', 'UBIGINT') THEN json_extract(raw_usage, '$.completion_tokens')::BIGINT END,
            CASE WHEN json_valid(raw_usage) AND json_type(raw_usage, '$.output_tokens') IN ('BIGINT', 'UBIGINT') THEN json_extract(raw_usage, '$.output_tokens')::BIGINT END, 0) AS c,
        COALESCE(total_tokens, CASE WHEN json_valid(raw_usage) AND json_type(raw_usage, '$.total_tokens') IN ('BIGINT', 'UBIGINT') THEN json_extract(raw_usage, '$.total_tokens')::BIGINT END,
            CASE WHEN json_valid(raw_usage) AND (json_type(raw_usage, '$.input_tokens') IN ('BIGINT', 'UBIGINT') OR json_type(raw_usage, '$.output_tokens') IN ('BIGINT', 'UBIGINT'))
                THEN COALESCE(CASE WHEN json_type(raw_usage, '$.input_tokens') IN ('BIGINT', 'UBIGINT') THEN json_extract(raw_usage, '$.input_tokens')::BIGINT END, 0)
                   + COALESCE(CASE WHEN json_type(raw_usage, '$.output_tokens') IN ('BIGINT', 'UBIGINT') THEN json_extract(raw_usage, '$.output_tokens')::BIGINT END, 0) END, 0) AS t
    FROM token_usage
)
SELECT timezone('UTC', time_bucket(INTERVAL 1 HOUR, n.ts AT TIME ZONE 'UTC')) AS window_start, n.model, count(*)::BIGINT AS calls, sum(t)::BIGINT AS total_tokens,
    sum(p * pr.prompt_price + c * pr.completion_price)::DECIMAL(38, 8) AS cost
FROM n LEFT JOIN model_prices pr ON pr.model = n.model GROUP BY ALL
