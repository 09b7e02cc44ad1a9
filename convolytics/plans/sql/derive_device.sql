, ua AS (
    SELECT a.event_id, a.agent_id, a.conversation_id, json_extract_string(p.j, '$.metadata.user_agent') AS user_agent
    FROM acc a JOIN parsed p USING (event_id)
    WHERE a.type = 'conversation' AND json_type(p.j, '$.metadata') = 'OBJECT' AND json_type(p.j, '$.metadata.user_agent') = 'VARCHAR'
)
SELECT event_id, agent_id, conversation_id, user_agent,
    CASE WHEN contains(user_agent, 'Mobile') THEN 'mobile' WHEN contains(user_agent, 'Tablet') THEN 'tablet' ELSE 'desktop' END AS device
FROM ua
