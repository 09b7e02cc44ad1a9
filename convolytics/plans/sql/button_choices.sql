, b AS (SELECT * FROM acc WHERE type = 'button'),
ch AS (
    SELECT agent_id, button_event, list(DISTINCT {'label': label, 'value': value} ORDER BY {'label': label, 'value': value}) AS choices
    FROM b GROUP BY ALL
)
SELECT b.event_id, b.agent_id, b.conversation_id, b.button_event, b.label, b.value, ch.choices
FROM b JOIN ch USING (agent_id, button_event)
