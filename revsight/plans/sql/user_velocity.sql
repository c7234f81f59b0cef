SELECT n.review_id, n.user_id, n.business_id, n.review_epoch, v.user_reviews_30m, v.user_reviews_1h,
       v.user_reviews_24h, v.user_review_count, v.user_business_review_count,
       v.user_business_review_count::DOUBLE / v.user_review_count AS user_business_concentration
FROM narrow n JOIN velocity v ON n.review_id = v.review_id
