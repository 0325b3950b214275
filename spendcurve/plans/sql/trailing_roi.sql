WITH days AS (
    SELECT
        advertiser_id, channel, period::DATE AS spend_date,
        sum(exact_cost) AS day_spend, sum(exact_revenue) AS day_revenue
    FROM facts
    GROUP BY ALL
)
SELECT
    advertiser_id, channel, spend_date,
    (count(*) OVER recent)::INTEGER AS active_days,
    (sum(day_spend) OVER recent)::DOUBLE AS spend,
    (sum(day_revenue) OVER recent)::DOUBLE AS revenue,
    CASE WHEN spend > 0 THEN (revenue - spend) / spend END AS trailing_roi
FROM days
WINDOW recent AS (
    PARTITION BY advertiser_id, channel ORDER BY spend_date RANGE INTERVAL 27 DAYS PRECEDING
)
