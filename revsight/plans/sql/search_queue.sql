SELECT review_id, business_name, investigation_priority, weighted_risk_score, signal_count, signal_rules_text
FROM mart WHERE requires_investigation
ORDER BY weighted_risk_score DESC, signal_count DESC, review_id LIMIT 50
