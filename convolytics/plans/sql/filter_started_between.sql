SELECT agent_id, conversation_id, started_at FROM live_store
WHERE started_at >= TIMESTAMPTZ '2026-03-09 00:00:00+00' AND started_at <= TIMESTAMPTZ '2026-03-15 23:59:59+00'
