, ips AS (
    SELECT agent_id, conversation_id, customer_id,
        CASE WHEN regexp_full_match(customer_ip_address, '(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])){3}')
            THEN (split_part(customer_ip_address, '.', 1)::BIGINT * 16777216 + split_part(customer_ip_address, '.', 2)::BIGINT * 65536
                + split_part(customer_ip_address, '.', 3)::BIGINT * 256 + split_part(customer_ip_address, '.', 4)::BIGINT) END AS ip
    FROM scope
)
SELECT r.country, r.city, r.timezone_name, count(*)::BIGINT AS conversations, count(DISTINCT i.customer_id)::BIGINT AS users
FROM ips i LEFT JOIN ip_ranges r ON i.ip BETWEEN r.start_ip AND r.end_ip
GROUP BY ALL
