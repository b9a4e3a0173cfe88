SELECT * FROM friend_purchases
