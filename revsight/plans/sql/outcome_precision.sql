SELECT g.scope, g.item, count(m.review_id) AS reviews,
       count(*) FILTER (o.outcome = 'CONFIRMED') AS confirmed, count(*) FILTER (o.outcome = 'DISMISSED') AS dismissed,
       round(100.0 * count(o.outcome) / nullif(count(m.review_id), 0), 2) AS decided_pct,
       round(100.0 * count(*) FILTER (o.outcome = 'CONFIRMED') / nullif(count(o.outcome), 0), 2) AS precision_pct
FROM (
  SELECT DISTINCT 'RULE' AS scope, rule_version_id AS item FROM evaluations
  UNION ALL SELECT 'PRIORITY', unnest(['P1', 'P2', 'P3', 'NONE'])
  UNION ALL SELECT 'QUEUE', 'ALL') g
LEFT JOIN (
  SELECT 'RULE' AS scope, rule_version_id AS item, review_id FROM evaluations WHERE evaluation_result = 'SIGNAL'
  UNION ALL SELECT 'PRIORITY', investigation_priority, review_id FROM risk
  UNION ALL SELECT 'QUEUE', 'ALL', review_id FROM risk WHERE requires_investigation) m
  ON m.scope = g.scope AND m.item = g.item
LEFT JOIN final_outcome o ON o.review_id = m.review_id
GROUP BY g.scope, g.item
