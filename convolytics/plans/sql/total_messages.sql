SELECT count(*)::BIGINT AS messages FROM scoped_msgs
