SELECT rule_id, rule_version_id, count(*) AS evaluations,
       count(*) FILTER (WHERE evaluation_result = 'SIGNAL') AS signals,
       count(*) FILTER (WHERE evaluation_result = 'NO_SIGNAL') AS no_signals,
       count(*) FILTER (WHERE evaluation_result = 'NOT_EVALUABLE') AS not_evaluable,
       round(100.0 * count(*) FILTER (WHERE evaluation_result = 'SIGNAL') / count(*), 4) AS signal_pct_all
FROM evaluations GROUP BY rule_id, rule_version_id
