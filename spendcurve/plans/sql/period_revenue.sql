SELECT period, sum(exact_revenue)::DOUBLE AS revenue
FROM facts
GROUP BY period
