SELECT CASE WHEN grouping(h.layer) = 1 THEN 'ALL' ELSE h.layer END AS layer,
       CASE WHEN grouping(h.dimension) = 1 THEN 'ALL' ELSE h.dimension END AS dimension,
       CASE WHEN grouping(h.layer) = 1 THEN NULL ELSE any_value(h.execution_id) END AS execution_id,
       count(*) AS rules,
       count(*) FILTER (WHERE passed AND bad_rows = 0) AS passed_rules,
       count(*) FILTER (WHERE passed AND bad_rows > 0) AS warning_rules,
       count(*) FILTER (WHERE NOT passed) AS failed_rules, round(avg(pct), 2) AS mean_pct
FROM dq_history h JOIN (SELECT layer, arg_max(execution_id, (executed_at, execution_id)) AS execution_id
                        FROM dq_history GROUP BY layer) l ON h.layer = l.layer AND h.execution_id = l.execution_id
GROUP BY GROUPING SETS ((h.layer, h.dimension), (h.layer), ())
