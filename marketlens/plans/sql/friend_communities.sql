WITH RECURSIVE reach(user_id, other) AS (
  SELECT DISTINCT user_id, user_id FROM friend_adjacency
  UNION
  SELECT r.user_id, a.friend_id FROM reach r JOIN friend_adjacency a ON a.user_id = r.other
),
labels AS (SELECT user_id, min(other) AS component_id FROM reach GROUP BY user_id)
SELECT user_id, component_id, count(*) OVER (PARTITION BY component_id) AS component_size FROM labels
