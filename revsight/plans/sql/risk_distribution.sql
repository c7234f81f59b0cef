SELECT s.dimension, s.value, s.sort_order, coalesce(c.reviews, 0) AS reviews, c.mean_score,
       round(100.0 * coalesce(c.reviews, 0) / (SELECT count(*) FROM risk), 2) AS pct_reviews
FROM (VALUES ('signal_level', 'HIGH', 1), ('signal_level', 'MEDIUM', 2), ('signal_level', 'LOW', 3),
             ('signal_level', 'NONE', 4), ('investigation_priority', 'P1', 1), ('investigation_priority', 'P2', 2),
             ('investigation_priority', 'P3', 3), ('investigation_priority', 'NONE', 4),
             ('risk_classification', 'POTENTIALLY_SUSPICIOUS', 1), ('risk_classification', 'SIGNAL_DETECTED', 2),
             ('risk_classification', 'NO_RELEVANT_SIGNAL', 3), ('evaluation_state', 'INCOMPLETE', 1),
             ('evaluation_state', 'COMPLETE', 2)) s(dimension, value, sort_order)
LEFT JOIN (
    SELECT dimension, value, count(*) AS reviews, round(avg(weighted_risk_score::DECIMAL(18,4)), 4)::DOUBLE AS mean_score
    FROM (SELECT 'signal_level' AS dimension, signal_level AS value, weighted_risk_score FROM risk
          UNION ALL SELECT 'investigation_priority', investigation_priority, weighted_risk_score FROM risk
          UNION ALL SELECT 'risk_classification', risk_classification, weighted_risk_score FROM risk
          UNION ALL SELECT 'evaluation_state', CASE WHEN has_incomplete_evaluation THEN 'INCOMPLETE' ELSE 'COMPLETE' END,
                           weighted_risk_score FROM risk)
    GROUP BY 1, 2) c ON s.dimension = c.dimension AND s.value = c.value
