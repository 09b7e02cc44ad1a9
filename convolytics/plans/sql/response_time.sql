SELECT count(*)::BIGINT AS pairs, avg(epoch_us(ts) - epoch_us(prev_ts)) / 1e6 AS mean_seconds FROM pairs
