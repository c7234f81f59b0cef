SELECT review_id, user_id, business_id, stars, review_text, review_ts, b_ok AS business_exists, reject_reason,
       _source_file, _record_checksum AS _bronze_record_checksum
FROM review_flagged WHERE reject_reason IS NOT NULL
