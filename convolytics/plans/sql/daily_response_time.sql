SELECT (ts AT TIME ZONE 'UTC')::DATE AS day, count(*)::BIGINT AS pairs, avg(epoch_us(ts) - epoch_us(prev_ts)) / 1e6 AS mean_seconds
FROM pairs GROUP BY ALL
