WITH totals AS (
    SELECT
        channel,
        coalesce(audience, 'unknown') AS audience,
        sum(exact_cost)::DOUBLE AS spend,
        sum(greatest(impressions, 0))::BIGINT AS shown,
        sum(greatest(conversions, 0))::BIGINT AS converted,
        (sum(exact_cost) FILTER (impressions >= 0))::DOUBLE AS shown_cost,
        (sum(exact_cost) FILTER (conversions >= 0))::DOUBLE AS converted_cost
    FROM facts
    GROUP BY ALL
)
SELECT
    channel, audience, spend, shown AS impressions, converted AS conversions,
    1000 * (shown_cost / nullif(shown, 0)) AS cpm,
    converted_cost / nullif(converted, 0) AS cost_per_conversion
FROM totals
