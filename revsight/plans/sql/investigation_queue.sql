SELECT m.review_id, m.user_id, m.business_id, m.business_name, m.review_text, m.stars, m.weighted_risk_score,
       m.signal_count, m.investigation_priority, m.signal_rules_text, f.user_reviews_30m, f.rating_deviation,
       f.text_repeat_count, f.account_age_days, f.user_business_concentration, f.business_spike_ratio,
       'PENDING_REVIEW' AS case_status
FROM mart m JOIN features f ON m.review_id = f.review_id
WHERE m.requires_investigation
