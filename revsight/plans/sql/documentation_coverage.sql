SELECT coalesce(table_schema, 'ALL') AS table_schema, count(*) AS columns, count(*) FILTER (WHERE has_entry) AS with_entry,
       count(*) FILTER (WHERE has_comment) AS with_comment, count(*) FILTER (WHERE has_entry AND has_comment) AS documented,
       round(100.0 * count(*) FILTER (WHERE has_entry AND has_comment) / count(*), 1) AS documented_pct
FROM (SELECT c.table_schema,
             (c.table_schema || '.' || c.table_name || '.' || c.column_name) IN (SELECT physical_name FROM data_dictionary)
                 AS has_entry,
             coalesce(regexp_replace(c.comment, '\s', '', 'g') <> '', false) AS has_comment
      FROM catalog_columns c)
GROUP BY GROUPING SETS ((table_schema), ())
