SELECT s.agent_id, s.conversation_id, EXISTS (SELECT 1 FROM fb_ok f WHERE f.agent_id = s.agent_id AND f.conversation_id = s.conversation_id) AS has_feedback
FROM live_store s
