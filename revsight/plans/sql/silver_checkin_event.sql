SELECT business_id, try_strptime(trim(item), '%Y-%m-%d %H:%M:%S') AS checkin_ts, _source_file,
       'brz-2022-03-22-a' AS _bronze_execution_id, _record_checksum AS _bronze_record_checksum,
       'slv-2022-03-22-a' AS _silver_execution_id, TIMESTAMP '2022-03-22 02:00:00' AS _silver_processed_at,
       'silver' AS _layer
FROM (SELECT *, unnest(string_split(date, ',')) AS item FROM brz_checkin WHERE date IS NOT NULL)
