SELECT city, rank, host_id, host_name, income FROM host_incomes WHERE rank <= 3
