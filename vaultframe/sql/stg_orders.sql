SELECT * FROM stg_o
