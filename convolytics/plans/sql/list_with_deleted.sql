SELECT agent_id, conversation_id, is_deleted FROM store WHERE NOT is_marked
