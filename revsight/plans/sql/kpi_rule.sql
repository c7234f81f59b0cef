SELECT e.rule_version_id, any_value(e.rule_id) AS rule_id, any_value(r.rule_name) AS rule_name,
       any_value(r.rule_type) AS rule_type, count(*) AS evaluations,
       count(*) FILTER (WHERE evaluation_result = 'SIGNAL') AS signals,
       count(*) FILTER (WHERE evaluation_result = 'NO_SIGNAL') AS no_signals,
       count(*) FILTER (WHERE evaluation_result = 'NOT_EVALUABLE') AS not_evaluable,
       round(100.0 * count(*) FILTER (WHERE evaluation_result = 'SIGNAL')
             / nullif(count(*) FILTER (WHERE evaluation_result <> 'NOT_EVALUABLE'), 0), 4) AS signal_pct_evaluable,
       round(100.0 * count(*) FILTER (WHERE evaluation_result <> 'NOT_EVALUABLE') / count(*), 2) AS coverage_pct
FROM evaluations e LEFT JOIN risk_rules r ON e.rule_id = r.rule_id
GROUP BY e.rule_version_id
