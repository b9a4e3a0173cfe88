SELECT * FROM campaign_subjects
