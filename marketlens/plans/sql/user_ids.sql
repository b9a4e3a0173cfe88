SELECT * FROM user_ids
