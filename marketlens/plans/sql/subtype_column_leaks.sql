SELECT * FROM (VALUES
  ('finished_at:not_bulk', (SELECT count(*) FROM campaigns WHERE campaign_type <> 'bulk' AND finished_at IS NOT NULL)),
  ('total_count:not_bulk', (SELECT count(*) FROM campaigns WHERE campaign_type <> 'bulk' AND total_count IS NOT NULL)),
  ('is_test:transactional', (SELECT count(*) FROM campaigns WHERE campaign_type = 'transactional' AND is_test IS NOT NULL)),
  ('position:not_trigger', (SELECT count(*) FROM campaigns WHERE campaign_type <> 'trigger' AND position IS NOT NULL)),
  ('subject_length:multichannel', (SELECT count(*) FROM campaigns WHERE channel = 'multichannel' AND subject_length IS NOT NULL))
) t("check", violations)
