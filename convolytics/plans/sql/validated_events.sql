-- Validated events and the merged conversation table, written for DuckDB as an
-- independent statement of the ingest rules.  Queries append to this WITH list.
WITH dedup AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS rn FROM event_log
    ) WHERE rn = 1
),
parsed AS (
    SELECT event_id, producer_id, flush_id, seq, type, ts, agent_id, conversation_id,
        COALESCE(json_valid(data) AND json_type(TRY_CAST(data AS JSON)) = 'OBJECT', false) AS is_object,
        CASE WHEN json_valid(data) THEN TRY_CAST(data AS JSON) END AS j
    FROM dedup
),
fields AS (
    SELECT *,
        json_type(j, '$.content') AS content_type,
        json_extract_string(j, '$.content') AS content,
        json_extract_string(j, '$.question') AS question,
        json_extract_string(j, '$.answer') AS answer,
        json_extract_string(j, '$.action_name') AS action_name,
        json_extract_string(j, '$.button_event') AS button_event,
        json_extract_string(j, '$.label') AS label,
        json_extract_string(j, '$.value') AS value,
        json_extract_string(j, '$.environment') AS conv_environment,
        CASE WHEN json_type(j, '$.is_used') = 'BOOLEAN' THEN json_extract(j, '$.is_used')::BOOLEAN END AS is_used,
        CASE WHEN json_type(j, '$.duration_ms') IN ('BIGINT', 'UBIGINT') THEN json_extract(j, '$.duration_ms')::BIGINT END AS duration_ms,
        CASE WHEN json_type(j, '$.error_msg') = 'VARCHAR' THEN json_extract_string(j, '$.error_msg') END AS error_msg,
        CASE WHEN json_type(j, '$.error_message') = 'VARCHAR' THEN json_extract_string(j, '$.error_message') END AS error_message,
        json_extract_string(j, '$.started_at') AS started_at_text,
        json_extract_string(j, '$.ended_at') AS ended_at_text,
        json_extract_string(j, '$.name') AS name,
        json_extract_string(j, '$.customer_id') AS customer_id,
        json_extract_string(j, '$.customer_ip_address') AS customer_ip_address,
        json_extract_string(j, '$.device') AS device,
        json_extract_string(j, '$.source') AS source,
        json_extract_string(j, '$.language') AS language,
        CASE WHEN json_type(j, '$.metadata') <> 'NULL' THEN json_extract(j, '$.metadata')::VARCHAR END AS metadata
    FROM parsed
),
filled AS (
    SELECT * REPLACE (
        COALESCE(agent_id, 'default') AS agent_id,
        COALESCE(conversation_id, last_value(CASE WHEN type = 'conversation' THEN conversation_id END IGNORE NULLS)
            OVER (PARTITION BY producer_id ORDER BY ts, seq, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS conversation_id
    ) FROM fields
),
checked AS (
    SELECT *, CASE
        WHEN NOT is_object THEN 'bad_json'
        WHEN type IS NULL OR type NOT IN ('conversation', 'question', 'answer', 'full', 'attachments', 'action', 'button') THEN 'unknown_type'
        WHEN conversation_id IS NULL OR regexp_full_match(conversation_id, '[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*') THEN 'missing_conversation_id'
        WHEN type IN ('question', 'answer') AND (content_type IS DISTINCT FROM 'VARCHAR' OR regexp_full_match(content, '[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*')) THEN 'invalid_content'
        WHEN type = 'full' AND (question IS NULL OR answer IS NULL
            OR regexp_full_match(question, '[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*')
            OR regexp_full_match(answer, '[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*')) THEN 'invalid_content'
        WHEN type = 'action' AND (action_name IS NULL OR regexp_full_match(action_name, '[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*')) THEN 'invalid_action'
        WHEN type = 'button' AND (button_event IS NULL OR label IS NULL OR value IS NULL
            OR regexp_full_match(button_event, '[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*')
            OR regexp_full_match(label, '[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*')
            OR regexp_full_match(value, '[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*')) THEN 'invalid_button'
    END AS reject_reason
    FROM filled
),
first_env AS (
    SELECT agent_id, conversation_id, COALESCE(arg_min({'v': conv_environment}, (ts, seq, event_id)).v, 'development') AS env
    FROM checked WHERE reject_reason IS NULL AND type = 'conversation' GROUP BY ALL
),
validated AS (
    SELECT c.*,
        CASE WHEN reject_reason IS NULL THEN row_number() OVER (PARTITION BY c.agent_id, c.conversation_id, reject_reason IS NULL ORDER BY ts, seq, event_id) - 1 END AS position,
        CASE WHEN reject_reason IS NULL THEN COALESCE(f.env, 'development') END AS environment
    FROM checked c LEFT JOIN first_env f USING (agent_id, conversation_id)
),
acc AS (SELECT * FROM validated WHERE reject_reason IS NULL),
batch AS (
    SELECT agent_id, conversation_id, min(ts) AS b_start, max(ts) AS b_end,
        bool_or(type = 'conversation') AS has_conv,
        bool_or(type = 'conversation' AND is_used IS DISTINCT FROM false) AS b_used,
        bool_or(type = 'conversation' AND is_used IS NOT DISTINCT FROM false) AS b_init,
        arg_min({'v': name}, (ts, seq, event_id)) FILTER (WHERE type = 'conversation').v AS f_name,
        arg_min({'v': customer_id}, (ts, seq, event_id)) FILTER (WHERE type = 'conversation').v AS f_customer_id,
        arg_min({'v': customer_ip_address}, (ts, seq, event_id)) FILTER (WHERE type = 'conversation').v AS f_ip,
        arg_min({'v': device}, (ts, seq, event_id)) FILTER (WHERE type = 'conversation').v AS f_device,
        arg_min({'v': source}, (ts, seq, event_id)) FILTER (WHERE type = 'conversation').v AS f_source,
        arg_min({'v': language}, (ts, seq, event_id)) FILTER (WHERE type = 'conversation').v AS f_language,
        arg_min({'v': conv_environment}, (ts, seq, event_id)) FILTER (WHERE type = 'conversation').v AS f_env,
        arg_min({'v': metadata}, (ts, seq, event_id)) FILTER (WHERE type = 'conversation').v AS f_metadata
    FROM acc GROUP BY ALL
),
store AS (
    SELECT
        COALESCE(s.agent_id, b.agent_id) AS agent_id,
        COALESCE(s.conversation_id, b.conversation_id) AS conversation_id,
        CASE WHEN s.id IS NULL THEN b.f_name ELSE s.name END AS name,
        CASE WHEN s.id IS NULL THEN b.f_customer_id ELSE s.customer_id END AS customer_id,
        CASE WHEN s.id IS NULL THEN b.f_ip ELSE s.customer_ip_address END AS customer_ip_address,
        CASE WHEN s.id IS NULL THEN b.f_device ELSE s.device END AS device,
        CASE WHEN s.id IS NULL THEN b.f_source ELSE s.source END AS source,
        CASE WHEN s.id IS NULL THEN b.f_language ELSE s.language END AS language,
        CASE WHEN s.id IS NULL THEN COALESCE(b.f_env, 'development') ELSE s.environment END AS environment,
        CASE WHEN s.id IS NULL THEN b.b_init ELSE s.was_initialized OR COALESCE(b.b_init, false) END AS was_initialized,
        CASE WHEN s.id IS NULL THEN NOT (b.has_conv AND NOT b.b_used) ELSE s.is_used OR COALESCE(b.b_used, false) END AS is_used,
        COALESCE(s.is_marked, false) AS is_marked,
        COALESCE(s.is_deleted, false) AS is_deleted,
        CASE WHEN s.id IS NULL THEN b.b_start ELSE least(s.started_at, b.b_start) END AS started_at,
        CASE WHEN s.id IS NULL THEN b.b_end ELSE greatest(s.ended_at, b.b_end) END AS ended_at,
        CASE WHEN s.id IS NULL THEN b.f_metadata ELSE s.metadata END AS metadata
    FROM conv_store s FULL OUTER JOIN batch b ON s.agent_id = b.agent_id AND s.conversation_id = b.conversation_id
),
scope AS (
    SELECT * FROM store WHERE environment = 'production' AND NOT is_deleted AND is_used
),
msgs AS (
    SELECT a.agent_id, a.conversation_id, a.event_id, a.seq, a.ts, p.part,
        CASE WHEN a.type = 'question' OR (a.type = 'full' AND p.part = 0) THEN 'end_user' ELSE 'agent' END AS sender,
        CASE WHEN a.type = 'full' AND p.part = 0 THEN a.question WHEN a.type = 'full' THEN a.answer ELSE a.content END AS content
    FROM acc a JOIN (SELECT 0 AS part UNION ALL SELECT 1) p ON p.part = 0 OR a.type = 'full'
    WHERE a.type IN ('question', 'answer', 'full')
),
scoped_msgs AS (
    SELECT m.* FROM msgs m SEMI JOIN scope s USING (agent_id, conversation_id)
),
pairs AS (
    SELECT * FROM (
        SELECT *, lag(sender) OVER w AS prev_sender, lag(ts) OVER w AS prev_ts
        FROM scoped_msgs WINDOW w AS (PARTITION BY agent_id, conversation_id ORDER BY ts, seq, event_id, part)
    ) WHERE sender = 'agent' AND prev_sender = 'end_user'
),
live_store AS (
    SELECT * FROM store WHERE NOT is_deleted
),
fb_checked AS (
    SELECT f.* REPLACE (COALESCE(f.agent_id, 'default') AS agent_id), CASE
        WHEN f.conversation_id IS NULL OR regexp_full_match(f.conversation_id, '[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*') THEN 'missing_conversation_id'
        WHEN s.conversation_id IS NULL THEN 'unknown_conversation'
        WHEN f.sentiment IS NULL OR f.sentiment NOT IN ('positive', 'neutral', 'negative') THEN 'invalid_sentiment'
        WHEN f.source IS NULL OR f.source NOT IN ('customer', 'platform') THEN 'invalid_source'
        WHEN length(f.comment) > 5000 THEN 'comment_too_long'
    END AS reject_reason
    FROM feedback f LEFT JOIN store s ON s.agent_id = COALESCE(f.agent_id, 'default') AND s.conversation_id = f.conversation_id
),
fb_ok AS (
    SELECT feedback_id, created_at, agent_id, conversation_id, sentiment, source, NULLIF(comment, '') AS comment, metadata
    FROM fb_checked WHERE reject_reason IS NULL
),
acts AS (
    SELECT a.*,
        CASE WHEN regexp_full_match(started_at_text, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})?') THEN TRY_CAST(CASE WHEN regexp_matches(started_at_text, '(Z|[+-]\d{2}:?\d{2})$') THEN started_at_text ELSE started_at_text || '+00:00' END AS TIMESTAMPTZ) END AS started_at,
        CASE WHEN regexp_full_match(ended_at_text, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})?') THEN TRY_CAST(CASE WHEN regexp_matches(ended_at_text, '(Z|[+-]\d{2}:?\d{2})$') THEN ended_at_text ELSE ended_at_text || '+00:00' END AS TIMESTAMPTZ) END AS ended_at
    FROM acc a WHERE type = 'action'
),
scoped_calls AS (
    SELECT c.*, COALESCE(c.duration_ms::DOUBLE, (epoch_us(c.ended_at) - epoch_us(c.started_at)) / 1000.0) AS effective_ms
    FROM acts c SEMI JOIN scope s USING (agent_id, conversation_id)
    WHERE c.action_name <> 'token_usage'
),
clicks AS (
    SELECT a.* FROM acc a SEMI JOIN scope s USING (agent_id, conversation_id) WHERE a.type = 'button'
),
timeline_rows AS (
    SELECT agent_id, conversation_id, event_id, ts, seq, part, sender, content, NULL::VARCHAR AS action_name FROM msgs
    UNION ALL
    SELECT agent_id, conversation_id, event_id, ts, seq, 0 AS part, 'agent' AS sender,
        'Action ' || action_name || ' performed' AS content, action_name
    FROM acc WHERE type = 'action' AND action_name <> 'token_usage'
),
tl AS (
    SELECT agent_id, conversation_id,
        (row_number() OVER (PARTITION BY agent_id, conversation_id ORDER BY ts, seq, event_id, part) - 1)::INT AS position,
        event_id, ts, sender, content, action_name, seq, part
    FROM timeline_rows
)
