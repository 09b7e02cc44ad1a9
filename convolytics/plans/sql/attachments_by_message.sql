, carriers AS (
    SELECT event_id, agent_id, conversation_id, ts FROM acc WHERE type IN ('question', 'answer', 'full', 'attachments')
), per_event AS (
    SELECT c.agent_id, c.conversation_id, c.event_id, c.ts,
        list({'file_id': f.file_id, 'position': f.position, 'filename': f.filename, 'sender': f.sender} ORDER BY f.position, f.file_id) AS files,
        count(*)::BIGINT AS file_count
    FROM carriers c JOIN attachment_files f USING (event_id) GROUP BY ALL
)
SELECT *, (sum(file_count) OVER (PARTITION BY agent_id, conversation_id))::BIGINT AS total_attachments FROM per_event
