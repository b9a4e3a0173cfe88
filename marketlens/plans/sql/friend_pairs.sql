SELECT * FROM friend_pairs
