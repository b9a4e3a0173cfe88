-- uses: duplicate_keys, missing_required, orphan_references, domain_violations, type_violations
WITH rules AS (
  SELECT * FROM (VALUES ('domain_violations', 'campaigns', 'campaign_type'), ('domain_violations', 'campaigns', 'channel'),
                        ('domain_violations', 'messages', 'message_type'), ('domain_violations', 'messages', 'channel'),
                        ('type_violations', 'messages', 'message_id'), ('type_violations', 'shop_events', 'user_session'),
                        ('type_violations', 'messages', 'client_id')) t("check", table_name, rule)
),
listed AS (
  SELECT 'domain_violations' AS "check", table_name, column_name AS rule FROM domain_violations
  UNION ALL SELECT 'type_violations', table_name, column_name FROM type_violations
)
SELECT 'duplicate_keys' AS "check", table_name, rule, CAST(violations AS BIGINT) AS violations FROM duplicate_keys
UNION ALL SELECT 'missing_required', table_name, rule, violations FROM missing_required
UNION ALL SELECT 'orphan_references', table_name, rule, violations FROM orphan_references
UNION ALL SELECT r."check", r.table_name, r.rule, (SELECT count(*) FROM listed l WHERE l."check" = r."check" AND l.table_name = r.table_name AND l.rule = r.rule)
FROM rules r
