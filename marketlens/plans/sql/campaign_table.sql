SELECT * FROM campaign_table
