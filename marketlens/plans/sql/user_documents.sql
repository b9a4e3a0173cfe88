SELECT u.user_id, coalesce(d.devices, []) AS devices
FROM user_ids u
LEFT JOIN (
  SELECT user_id, list({'client_id': client_id, 'user_device_id': user_device_id, 'first_purchase_date': first_purchase_date}
                       ORDER BY client_id) AS devices
  FROM client_registry WHERE user_id IS NOT NULL GROUP BY user_id
) d USING (user_id)
