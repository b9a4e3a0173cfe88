SELECT * FROM purchasing_users
