SELECT agent_id, conversation_id, position, event_id, ts, sender, content, action_name FROM tl
