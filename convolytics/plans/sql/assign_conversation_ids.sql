, orphans AS (
    SELECT event_id, producer_id, flush_id, ts, seq FROM validated
    WHERE conversation_id IS NULL OR regexp_full_match(conversation_id, '[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*')
), firsts AS (
    SELECT producer_id, flush_id, arg_min(event_id, (ts, seq, event_id)) AS first_id FROM orphans GROUP BY ALL
)
SELECT o.event_id, o.producer_id, o.flush_id, 'conv_' || left(sha256(o.producer_id || ':' || f.first_id::VARCHAR), 12) AS conversation_id
FROM orphans o JOIN firsts f USING (producer_id, flush_id)
