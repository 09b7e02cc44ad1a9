SELECT event_id, agent_id, conversation_id, type, ts, position::BIGINT AS position, environment, reject_reason FROM validated
