WITH totals AS (
    SELECT
        channel, date_trunc('quarter', period)::DATE AS quarter_start, advertiser_id, campaign_id,
        sum(exact_cost) AS spent, sum(exact_revenue) AS earned
    FROM facts
    WHERE campaign_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    channel, quarter_start,
    (row_number() OVER (
        PARTITION BY channel, quarter_start ORDER BY earned - spent DESC, advertiser_id, campaign_id
    ))::INTEGER AS position,
    advertiser_id, campaign_id, spent::DOUBLE AS spend, earned::DOUBLE AS revenue
FROM totals
QUALIFY position <= 10
