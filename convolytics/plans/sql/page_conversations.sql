SELECT * FROM (
    SELECT agent_id, conversation_id, started_at,
        row_number() OVER (ORDER BY started_at DESC NULLS LAST, agent_id COLLATE "binary", conversation_id COLLATE "binary")::BIGINT AS rank,
        (count(*) OVER ())::BIGINT AS total_count
    FROM live_store
) WHERE rank BETWEEN 21 AND 30
