-- The usable campaign rows. Money is repeated as decimals, so that sums of it are exact.
SELECT
    record_id, advertiser_id, campaign_id, market, audience, impressions, conversions, notes,
    received_at, period, cost, channel, floored_roi AS roi, revenue,
    cost::DECIMAL(38, 6) AS exact_cost,
    revenue::DECIMAL(38, 6) AS exact_revenue
FROM parsed
WHERE usable
