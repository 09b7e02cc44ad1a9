, steps AS (
    SELECT button_event AS to_event, value AS to_value,
        lag(button_event) OVER w AS from_event, lag(value) OVER w AS from_value, lag(event_id) OVER w AS prev_id
    FROM clicks WINDOW w AS (PARTITION BY agent_id, conversation_id ORDER BY ts, seq, event_id)
), counted AS (
    SELECT from_event, from_value, to_event, to_value, count(*)::BIGINT AS pairs FROM steps WHERE prev_id IS NOT NULL GROUP BY ALL
)
SELECT (row_number() OVER (ORDER BY pairs DESC, from_event COLLATE "binary", from_value, to_event, to_value))::INT AS rank,
    from_event, from_value, to_event, to_value, pairs
FROM counted QUALIFY rank <= 10
