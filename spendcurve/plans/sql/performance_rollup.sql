WITH labelled AS (
    SELECT
        coalesce(industry, 'unknown') AS trade,
        coalesce(channel_group, 'unknown') AS family,
        strftime(period, '%Y-%m') AS month,
        exact_cost, exact_revenue
    FROM facts
    LEFT JOIN advertisers USING (advertiser_id)
    LEFT JOIN channel_catalog USING (channel)
)
SELECT
    (3 - grouping(trade) - grouping(family) - grouping(month))::INTEGER AS n_keys,
    coalesce(trade, 'all') AS industry,
    coalesce(family, 'all') AS channel_group,
    coalesce(month, 'all') AS year_month,
    count(*) AS n_facts,
    sum(exact_cost)::DOUBLE AS spend,
    sum(exact_revenue)::DOUBLE AS revenue,
    CASE WHEN spend > 0 THEN (revenue - spend) / spend END AS historical_roi
FROM labelled
GROUP BY ROLLUP (trade, family, month)
HAVING n_facts > 0
