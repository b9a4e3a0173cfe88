-- uses: campaign_effectiveness, product_purchase_counts, post_campaign_purchases
SELECT 'effectiveness' AS part, campaign_id, campaign_type, CAST(NULL AS BIGINT) AS product_pk, CAST(NULL AS INTEGER) AS user_id,
       conversion_rate AS value
FROM campaign_effectiveness
UNION ALL SELECT 'product_purchases', NULL, NULL, product_pk, NULL, CAST(total AS DOUBLE) FROM product_purchase_counts
UNION ALL SELECT 'post_campaign', NULL, NULL, NULL, user_id, CAST(purchased_products AS DOUBLE) FROM post_campaign_purchases
