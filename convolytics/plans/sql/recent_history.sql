SELECT customer_id, rank, agent_id, conversation_id, event_id, ts, sender, content FROM (
    SELECT s.customer_id, t.*,
        (row_number() OVER (PARTITION BY s.customer_id ORDER BY t.ts DESC, t.seq DESC, t.event_id DESC, t.part DESC))::INT AS rank
    FROM tl t JOIN live_store s USING (agent_id, conversation_id)
    WHERE s.customer_id IS NOT NULL AND t.action_name IS NULL
) WHERE rank <= 5
