SELECT tip_id, user_id, business_id, trim(text) AS tip_text, try_strptime(date, '%Y-%m-%d %H:%M:%S') AS tip_ts,
       compliment_count, _source_file, 'brz-2022-03-22-a' AS _bronze_execution_id,
       _record_checksum AS _bronze_record_checksum, 'slv-2022-03-22-a' AS _silver_execution_id,
       TIMESTAMP '2022-03-22 02:00:00' AS _silver_processed_at, 'silver' AS _layer
FROM (SELECT *, row_number() OVER (PARTITION BY tip_id ORDER BY _record_checksum, _source_file) AS rn
      FROM (SELECT *, sha256(coalesce(user_id, '') || '||' || coalesce(business_id, '') || '||' || coalesce(date, '')
                             || '||' || coalesce(text, '')) AS tip_id FROM brz_tip))
WHERE rn = 1
