SELECT * EXCLUDE (exact_cost, exact_revenue)
FROM facts
