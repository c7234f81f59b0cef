SELECT qualified_name, expected, actual,
       CASE WHEN expected = 'public' AND actual IS NULL THEN 'MATCH'
            WHEN expected <> 'public' AND actual IS NULL THEN 'MISSING'
            WHEN expected <> 'public' AND expected = actual THEN 'MATCH' ELSE 'DIFFERENT' END AS status,
       CASE WHEN expected = 'public' AND actual IS NULL THEN true
            WHEN expected <> 'public' AND expected = actual THEN true ELSE false END AS passed
FROM (SELECT c.table_schema || '.' || c.table_name || '.' || c.column_name AS qualified_name, d.w AS expected,
             c.sensitivity_tag AS actual
      FROM catalog_columns c
      JOIN (SELECT physical_name, min(lower(string_split_regex(trim(sensitivity), '\s+')[1])) AS w
            FROM data_dictionary WHERE sensitivity IS NOT NULL GROUP BY 1) d
        ON d.physical_name = c.table_schema || '.' || c.table_name || '.' || c.column_name)
