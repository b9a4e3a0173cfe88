SELECT attribute, client_id, count(DISTINCT value) AS distinct_values FROM (
  SELECT 'email_provider' AS attribute, client_id, email_provider AS value FROM messages
  UNION ALL SELECT 'stream', client_id, stream FROM messages
  UNION ALL SELECT 'platform', client_id, platform FROM messages
) WHERE value IS NOT NULL
GROUP BY attribute, client_id
HAVING count(DISTINCT value) >= 2
