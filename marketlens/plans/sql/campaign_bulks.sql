SELECT * FROM campaign_bulks
