SELECT agent_id, conversation_id,
    count(*) FILTER (WHERE reject_reason IS NULL AND type IN ('question', 'full'))::BIGINT AS questions,
    count(*) FILTER (WHERE reject_reason IS NULL AND type IN ('answer', 'full'))::BIGINT AS answers,
    count(*) FILTER (WHERE reject_reason IS NULL AND type = 'attachments')::BIGINT AS attachments,
    count(*) FILTER (WHERE reject_reason IS NULL AND type = 'action')::BIGINT AS actions,
    count(*) FILTER (WHERE reject_reason IS NULL AND type = 'button')::BIGINT AS buttons,
    count(*) FILTER (WHERE reject_reason IS NOT NULL)::BIGINT AS errors
FROM validated GROUP BY agent_id, conversation_id
