SELECT id,
       try_cast(
           replace(regexp_extract(COLUMNS(* EXCLUDE (id)), '^\$([0-9][0-9,]*)', 1), ',', '')
           AS BIGINT
       )
FROM (SELECT id, price, weekly_price, monthly_price, security_deposit, cleaning_fee FROM listings)
