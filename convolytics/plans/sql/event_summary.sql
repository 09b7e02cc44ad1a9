-- standalone
WITH d AS (SELECT DISTINCT ON (event_id) event_id, type FROM event_log ORDER BY event_id, received_at)
SELECT count(*) FILTER (WHERE type = 'conversation')::BIGINT AS conversations,
    count(*) FILTER (WHERE type = 'question')::BIGINT AS questions,
    count(*) FILTER (WHERE type = 'answer')::BIGINT AS answers,
    count(*) FILTER (WHERE type = 'attachments')::BIGINT AS attachments,
    count(*) FILTER (WHERE type = 'action')::BIGINT AS actions,
    count(*) FILTER (WHERE type = 'button')::BIGINT AS buttons,
    count(*) FILTER (WHERE type IN ('conversation', 'question', 'answer', 'attachments', 'action', 'button'))::BIGINT AS total
FROM d
