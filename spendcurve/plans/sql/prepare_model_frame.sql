WITH periods AS (
    SELECT
        period,
        sum(exact_revenue)::DOUBLE AS revenue,
        (SELECT list(DISTINCT channel ORDER BY channel) FROM facts) AS channels
    FROM facts
    GROUP BY period
), grid AS (
    SELECT period, revenue, unnest(channels) AS channel, generate_subscripts(channels, 1) AS place
    FROM periods
), cells AS (
    SELECT period, channel, sum(exact_cost)::DOUBLE AS spend FROM facts GROUP BY ALL
)
SELECT period, channel, place::INTEGER AS position, coalesce(spend, 0) AS spend, revenue
FROM grid
LEFT JOIN cells USING (period, channel)
