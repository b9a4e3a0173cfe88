SELECT friend1, friend2 FROM friend_pairs WHERE friend1 = 500000101
