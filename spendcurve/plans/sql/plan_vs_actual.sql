WITH planned AS (
    SELECT request_id, channel, coalesce(sum(planned_spend::DECIMAL(38, 6)), 0) AS planned
    FROM budget_requests
    JOIN plan_lines USING (request_id)
    WHERE start_date <= end_date AND channel IS NOT NULL
    GROUP BY ALL
), actual AS (
    SELECT request_id, channel, sum(exact_cost) AS spent, sum(exact_revenue) AS earned
    FROM budget_requests
    JOIN facts USING (advertiser_id)
    WHERE period::DATE BETWEEN start_date AND end_date
    GROUP BY ALL
)
SELECT
    request_id, channel,
    coalesce(planned, 0)::DOUBLE AS planned_spend,
    coalesce(spent, 0)::DOUBLE AS actual_spend,
    coalesce(earned, 0)::DOUBLE AS actual_revenue,
    CASE WHEN planned IS NULL THEN 'actual_only' WHEN spent IS NULL THEN 'planned_only'
        ELSE 'both' END AS coverage
FROM planned
FULL JOIN actual USING (request_id, channel)
