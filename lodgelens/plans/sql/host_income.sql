SELECT * FROM host_incomes
