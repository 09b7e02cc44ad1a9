-- standalone
WITH r AS (
    SELECT *, CASE WHEN json_valid(raw_usage) THEN raw_usage::JSON END AS j FROM token_usage
), f AS (
    SELECT usage_id, prompt_tokens, completion_tokens, total_tokens, embedding_tokens,
        CASE WHEN json_type(j, '$.prompt_tokens') IN ('BIGINT', 'UBIGINT') THEN json_extract(j, '$.prompt_tokens')::BIGINT END AS rp,
        CASE WHEN json_type(j, '$.completion_tokens') IN ('BIGINT', 'UBIGINT') THEN json_extract(j, '$.completion_tokens')::BIGINT END AS rc,
        CASE WHEN json_type(j, '$.total_tokens') IN ('BIGINT', 'UBIGINT') THEN json_extract(j, '$.total_tokens')::BIGINT END AS rt,
        CASE WHEN json_type(j, '$.input_tokens') IN ('BIGINT', 'UBIGINT') THEN json_extract(j, '$.input_tokens')::BIGINT END AS ri,
        CASE WHEN json_type(j, '$.output_tokens') IN ('BIGINT', 'UBIGINT') THEN json_extract(j, '$.output_tokens')::BIGINT END AS ro
    FROM r
)
SELECT usage_id,
    COALESCE(prompt_tokens, rp, ri, 0)::BIGINT AS prompt_tokens,
    COALESCE(completion_tokens, rc, ro, 0)::BIGINT AS completion_tokens,
    COALESCE(total_tokens, rt, CASE WHEN ri IS NOT NULL OR ro IS NOT NULL THEN COALESCE(ri, 0) + COALESCE(ro, 0) END, 0)::BIGINT AS total_tokens,
    COALESCE(embedding_tokens, 0)::BIGINT AS embedding_tokens
FROM f
