SELECT
    period,
    row_number() OVER (ORDER BY period) AS position,
    sum(exact_cost)::DOUBLE AS total_spend,
    sum(exact_revenue)::DOUBLE AS revenue
FROM facts
GROUP BY period
