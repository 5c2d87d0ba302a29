WITH earners AS (SELECT city, host_id, income, rank FROM host_incomes WHERE income > 0),
compared AS (
    SELECT a.*, sum(abs(a.income - b.income)) AS differences
    FROM earners a JOIN earners b ON a.city IS NOT DISTINCT FROM b.city
    GROUP BY ALL
)
SELECT city, count(*) AS n_hosts, sum(income)::BIGINT AS total_income,
       sum(income) FILTER (rank <= 3) / sum(income) AS top3_share,
       coalesce(sum(income) FILTER (n_listings > 1), 0) / sum(income) AS multi_host_share,
       sum(differences) / (2 * count(*) * sum(income)) AS gini
FROM compared JOIN portfolios USING (host_id)
GROUP BY city
