SELECT * FROM stg_c
