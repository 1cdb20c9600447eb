SELECT * FROM stg_l
