SELECT normalized_text_hash, text_repeat_count, distinct_authors, text_length FROM texts
