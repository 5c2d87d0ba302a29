WITH incomes AS (
    SELECT city, neighbourhood, host_id, sum(price * nights)::BIGINT AS income
    FROM homes JOIN assigned USING (id) JOIN nights USING (id)
    WHERE neighbourhood IS NOT NULL AND price IS NOT NULL
    GROUP BY ALL
)
SELECT city, neighbourhood, row_number() OVER (market ORDER BY income DESC, host_id)::INT AS rank,
       host_id, income, income / nullif(sum(income) OVER market, 0) AS income_share
FROM incomes WINDOW market AS (PARTITION BY city, neighbourhood) QUALIFY rank <= 3
