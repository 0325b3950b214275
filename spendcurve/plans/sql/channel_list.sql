SELECT
    advertiser_id, channel,
    (row_number() OVER (PARTITION BY advertiser_id ORDER BY channel))::INTEGER AS position,
    count(DISTINCT period) AS active_periods,
    min(period) AS first_period,
    max(period) AS last_period,
    any_value(n_periods) AS n_periods
FROM facts
JOIN (SELECT advertiser_id, count(DISTINCT period) AS n_periods FROM facts GROUP BY ALL)
    USING (advertiser_id)
GROUP BY advertiser_id, channel
