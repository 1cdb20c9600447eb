-- needs: record_status
SELECT hash_key, record_source, load_ts, status FROM record_status
