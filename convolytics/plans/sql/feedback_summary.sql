, counts AS (
    SELECT sentiment, count(*) AS n FROM fb_ok f SEMI JOIN scope s USING (agent_id, conversation_id)
    WHERE source = 'customer' GROUP BY ALL
)
SELECT v.sentiment, COALESCE(c.n, 0)::BIGINT AS feedback,
    CASE WHEN sum(COALESCE(c.n, 0)) OVER () > 0 THEN 100.0 * COALESCE(c.n, 0) / sum(COALESCE(c.n, 0)) OVER () END AS share_pct
FROM (VALUES ('positive'), ('neutral'), ('negative')) v(sentiment) LEFT JOIN counts c USING (sentiment)
