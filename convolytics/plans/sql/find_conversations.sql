SELECT agent_id, conversation_id FROM live_store s
WHERE device = 'mobile'
    AND started_at BETWEEN TIMESTAMPTZ '2026-03-02 00:00:00+00' AND TIMESTAMPTZ '2026-03-22 23:59:59+00'
    AND EXISTS (SELECT 1 FROM msgs m WHERE m.agent_id = s.agent_id AND m.conversation_id = s.conversation_id)
    AND EXISTS (SELECT 1 FROM msgs m WHERE m.agent_id = s.agent_id AND m.conversation_id = s.conversation_id AND contains(lower(m.content), 'error'))
    AND NOT EXISTS (SELECT 1 FROM fb_ok f WHERE f.agent_id = s.agent_id AND f.conversation_id = s.conversation_id)
