SELECT
    count(*) AS n_facts,
    coalesce(sum(exact_cost), 0)::DOUBLE AS spend,
    coalesce(sum(exact_revenue), 0)::DOUBLE AS revenue
FROM facts
