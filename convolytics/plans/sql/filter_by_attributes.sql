SELECT agent_id, conversation_id FROM live_store WHERE device = 'mobile' AND language = 'es'
