SELECT list_name, rank::INTEGER AS rank, review_id, investigation_priority, weighted_risk_score, signal_count, signal_rules
FROM (
    SELECT 'investigate' AS list_name, row_number() OVER (ORDER BY CASE investigation_priority WHEN 'P1' THEN 1
               WHEN 'P2' THEN 2 ELSE 3 END, weighted_risk_score DESC, signal_count DESC, review_id) AS rank, *
    FROM risk WHERE requires_investigation
    UNION ALL
    SELECT 'multi_signal', row_number() OVER (ORDER BY signal_count DESC, weighted_risk_score DESC, review_id), *
    FROM risk WHERE signal_count >= 2
) WHERE rank <= 100
