SELECT agent_id, conversation_id FROM live_store
WHERE contains(lower(name), lower('ABOUT')) AND contains(lower(customer_id), lower('CUS_00'))
