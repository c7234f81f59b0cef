SELECT c.table_schema || '.' || c.table_name || '.' || c.column_name AS qualified_name, c.data_type, c.comment,
       CASE WHEN c.is_nullable = 'NO' THEN 'required' ELSE 'optional' END AS requirement,
       c.sensitivity_tag AS sensitivity, d.w AS dictionary_sensitivity
FROM catalog_columns c
LEFT JOIN (SELECT physical_name, min(lower(string_split_regex(trim(sensitivity), '\s+')[1])) AS w
           FROM data_dictionary WHERE sensitivity IS NOT NULL GROUP BY 1) d
  ON d.physical_name = c.table_schema || '.' || c.table_name || '.' || c.column_name
