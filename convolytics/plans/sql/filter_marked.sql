SELECT agent_id, conversation_id FROM live_store WHERE is_marked
