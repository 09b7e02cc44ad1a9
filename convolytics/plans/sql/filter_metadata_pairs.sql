SELECT agent_id, conversation_id FROM live_store
WHERE json_valid(metadata) AND json_type(metadata) = 'OBJECT'
    AND json_extract_string(metadata, '$.plan') = 'pro' AND json_extract_string(metadata, '$.segment.tier') = 'gold'
