SELECT array_to_string(list_sort(signal_rules), ' + ') AS combination, any_value(len(signal_rules))::INTEGER AS size,
       count(*) AS reviews, count(*) FILTER (WHERE requires_investigation) AS cases_to_investigate
FROM risk WHERE signal_count >= 1
GROUP BY 1 ORDER BY reviews DESC, combination LIMIT 15
