SELECT m.review_id, CASE WHEN m.user_id IS NOT NULL THEN 'u_' || left(sha256('' || m.user_id), 10) END AS user_alias,
       m.business_name, left(m.review_text, 200) AS review_text, m.stars, m.weighted_risk_score, m.signal_count,
       m.investigation_priority, m.signal_rules_text
FROM mart m WHERE m.requires_investigation
ORDER BY m.weighted_risk_score DESC, m.signal_count DESC, m.review_id LIMIT 200
