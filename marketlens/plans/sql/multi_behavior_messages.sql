SELECT DISTINCT row_ord, message_id, flags FROM (
  SELECT row_ord, message_id, CAST(coalesce(CAST(is_opened AS INTEGER), 0) + coalesce(CAST(is_clicked AS INTEGER), 0) + coalesce(CAST(is_unsubscribed AS INTEGER), 0) + coalesce(CAST(is_hard_bounced AS INTEGER), 0) + coalesce(CAST(is_soft_bounced AS INTEGER), 0) + coalesce(CAST(is_complained AS INTEGER), 0) + coalesce(CAST(is_blocked AS INTEGER), 0) + coalesce(CAST(is_purchased AS INTEGER), 0) AS INTEGER) AS flags FROM messages
) WHERE flags > 1
