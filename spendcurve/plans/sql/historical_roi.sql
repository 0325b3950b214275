SELECT *, CASE WHEN spend > 0 THEN (revenue - spend) / spend END AS historical_roi
FROM (
    SELECT
        coalesce(sum(exact_cost), 0)::DOUBLE AS spend,
        coalesce(sum(exact_revenue), 0)::DOUBLE AS revenue
    FROM facts
)
