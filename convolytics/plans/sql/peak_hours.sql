SELECT weekday, hour, messages, (rank() OVER (ORDER BY messages DESC))::INT AS rank FROM (
    SELECT isodow(ts AT TIME ZONE 'UTC')::INT AS weekday, hour(ts AT TIME ZONE 'UTC')::INT AS hour, count(*)::BIGINT AS messages
    FROM scoped_msgs GROUP BY ALL
)
