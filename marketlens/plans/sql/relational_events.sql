SELECT * FROM relational_events
