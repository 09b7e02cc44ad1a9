SELECT agent_id, conversation_id FROM live_store s
WHERE EXISTS (SELECT 1 FROM acc a WHERE a.type = 'action' AND a.action_name = 'open_ticket' AND a.agent_id = s.agent_id AND a.conversation_id = s.conversation_id)
