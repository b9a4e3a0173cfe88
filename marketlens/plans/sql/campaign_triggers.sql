SELECT * FROM campaign_triggers
