WITH RECURSIVE walk(user_id, hops) AS (
  SELECT CAST(500000101 AS INTEGER), 0
  UNION
  SELECT a.friend_id, w.hops + 1
  FROM walk w JOIN friend_adjacency a ON a.user_id = w.user_id
  WHERE w.hops < 3 AND a.friend_id <> a.user_id
)
SELECT user_id, CAST(min(hops) AS INTEGER) AS hops FROM walk WHERE user_id <> 500000101 GROUP BY user_id
