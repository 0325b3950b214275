SELECT *, CASE WHEN spend > 0 THEN (revenue - spend) / spend END AS historical_roi
FROM (
    SELECT
        advertiser_id, n_rows,
        count(period) AS n_facts,
        count(DISTINCT period) AS n_periods,
        coalesce(sum(exact_cost), 0)::DOUBLE AS spend,
        coalesce(sum(exact_revenue), 0)::DOUBLE AS revenue
    FROM (SELECT advertiser_id, count(*) AS n_rows FROM campaigns GROUP BY ALL)
    LEFT JOIN facts USING (advertiser_id)
    GROUP BY ALL
)
