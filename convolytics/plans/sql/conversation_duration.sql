SELECT count(*)::BIGINT AS conversations, avg(epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS mean_seconds
FROM scope WHERE started_at IS NOT NULL AND ended_at IS NOT NULL
