SELECT count(DISTINCT customer_id)::BIGINT AS users FROM scope
