SELECT agent_id, conversation_id FROM live_store s
WHERE EXISTS (SELECT 1 FROM fb_ok f WHERE f.agent_id = s.agent_id AND f.conversation_id = s.conversation_id AND f.sentiment = 'negative' AND f.source = 'customer')
