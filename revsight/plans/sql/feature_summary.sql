SELECT count(*) AS reviews, max(user_reviews_30m) AS max_reviews_30m, max(user_reviews_24h) AS max_reviews_24h,
       max(text_repeat_count) AS max_text_repeat, max(business_spike_ratio) AS max_business_spike_ratio
FROM features
