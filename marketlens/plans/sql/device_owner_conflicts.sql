SELECT client_id, count(DISTINCT user_id) AS owners, min(user_id) AS min_user_id, max(user_id) AS max_user_id
FROM (SELECT client_id, user_id FROM messages UNION ALL SELECT client_id, user_id FROM first_purchases)
WHERE user_id IS NOT NULL
GROUP BY client_id
HAVING count(DISTINCT user_id) > 1
