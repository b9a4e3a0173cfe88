SELECT * FROM friend_adjacency
