SELECT l.layer, e.execution_id, e.executed_at,
       CASE WHEN e.execution_id IS NULL THEN NULL ELSE coalesce(m.missing, 0) END::BIGINT AS missing_rules,
       CASE WHEN e.execution_id IS NULL THEN NULL ELSE coalesce(s.repeated, 0) END::BIGINT AS repeated_rules,
       CASE WHEN e.execution_id IS NULL THEN NULL ELSE coalesce(s.high_failed, 0) END::BIGINT AS failed_high_rules,
       (e.execution_id IS NULL OR coalesce(m.missing, 0) > 0 OR coalesce(s.repeated, 0) > 0
        OR coalesce(s.high_failed, 0) > 0) AS blocked,
       CASE WHEN e.execution_id IS NULL THEN 'NO_EXECUTION' WHEN coalesce(m.missing, 0) > 0 THEN 'MISSING_RULE'
            WHEN coalesce(s.repeated, 0) > 0 THEN 'REPEATED_RULE'
            WHEN coalesce(s.high_failed, 0) > 0 THEN 'HIGH_RULE_FAILED' END AS reason
FROM (VALUES ('bronze'), ('silver')) l(layer)
LEFT JOIN (SELECT layer, arg_max(execution_id, (executed_at, execution_id)) AS execution_id, max(executed_at) AS executed_at
           FROM dq_history GROUP BY layer) e ON e.layer = l.layer
LEFT JOIN (SELECT h.layer, count(DISTINCT h.rule_id) FILTER (WHERE h.n > 1) AS repeated, sum(h.high_failed) AS high_failed
           FROM (SELECT layer, execution_id, rule_id, count(*) AS n,
                        count(*) FILTER (WHERE severity = 'high' AND NOT passed) AS high_failed
                 FROM dq_history GROUP BY ALL) h
           JOIN (SELECT layer, arg_max(execution_id, (executed_at, execution_id)) AS execution_id
                 FROM dq_history GROUP BY layer) x ON x.layer = h.layer AND x.execution_id = h.execution_id
           GROUP BY h.layer) s ON s.layer = l.layer
LEFT JOIN (SELECT c.layer, count(*) AS missing
           FROM (SELECT DISTINCT layer, rule_id FROM dq_rule_catalog
                 WHERE NOT EXISTS (SELECT 1 FROM dq_audit a WHERE a.rule_id = dq_rule_catalog.rule_id
                                   AND a.violation <> 'REPEATED_ID')) c
           JOIN (SELECT layer, arg_max(execution_id, (executed_at, execution_id)) AS execution_id
                 FROM dq_history GROUP BY layer) x ON x.layer = c.layer
           WHERE NOT EXISTS (SELECT 1 FROM dq_history h WHERE h.layer = c.layer AND h.execution_id = x.execution_id
                             AND h.rule_id = c.rule_id)
           GROUP BY c.layer) m ON m.layer = l.layer
