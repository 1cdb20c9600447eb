WITH red AS (SELECT * FROM stg_c QUALIFY row_number() OVER (PARTITION BY h_customer_pk, record_source, load_ts ORDER BY hd_customer_contact DESC) = 1),
chg AS (SELECT *, lag(hd_customer_contact) OVER (PARTITION BY h_customer_pk, record_source ORDER BY load_ts) AS prev FROM red)
SELECT phone, account_balance, customer_address, record_source, h_customer_pk, load_ts, hd_customer_contact AS hashdiff
FROM chg WHERE prev IS NULL OR prev <> hd_customer_contact
