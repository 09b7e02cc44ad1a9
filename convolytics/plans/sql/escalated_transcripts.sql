SELECT agent_id, conversation_id, position, event_id, ts, sender, content, action_name FROM tl t
WHERE EXISTS (SELECT 1 FROM scope s WHERE s.agent_id = t.agent_id AND s.conversation_id = t.conversation_id)
    AND EXISTS (SELECT 1 FROM acc a WHERE a.type = 'action' AND a.action_name IN ('fallback_to_human', 'open_ticket', 'ticket', 'contact_human')
        AND a.agent_id = t.agent_id AND a.conversation_id = t.conversation_id)
