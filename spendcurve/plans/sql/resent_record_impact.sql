WITH marked AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY record_id, advertiser_id, period, channel, cost, roi) > 1
            AS is_copy
    FROM facts
), totals AS (
    SELECT
        advertiser_id,
        count(*) AS n_facts,
        count(*) FILTER (is_copy) AS n_copies,
        coalesce(sum(exact_cost) FILTER (is_copy), 0)::DOUBLE AS copied_spend,
        coalesce(sum(exact_revenue) FILTER (is_copy), 0)::DOUBLE AS copied_revenue,
        sum(exact_cost)::DOUBLE AS spent,
        sum(exact_revenue)::DOUBLE AS earned,
        (sum(exact_cost) FILTER (NOT is_copy))::DOUBLE AS spent_once,
        (sum(exact_revenue) FILTER (NOT is_copy))::DOUBLE AS earned_once
    FROM marked
    GROUP BY advertiser_id
)
SELECT
    advertiser_id, n_facts, n_copies, copied_spend, copied_revenue,
    CASE WHEN spent > 0 THEN (earned - spent) / spent END AS historical_roi,
    CASE WHEN spent_once > 0 THEN (earned_once - spent_once) / spent_once END AS deduplicated_roi
FROM totals
