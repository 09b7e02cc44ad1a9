SELECT agent_id, conversation_id FROM live_store s
WHERE EXISTS (SELECT 1 FROM msgs m WHERE m.agent_id = s.agent_id AND m.conversation_id = s.conversation_id AND contains(lower(m.content), 'refund'))
