SELECT device, count(*)::BIGINT AS conversations, 100.0 * count(*) / sum(count(*)) OVER () AS share_pct FROM scope GROUP BY ALL
