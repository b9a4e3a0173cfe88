SELECT * FROM relational_events WHERE user_id = 500000101
