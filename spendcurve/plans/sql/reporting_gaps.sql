SELECT
    advertiser_id,
    day + 1 AS gap_start,
    lead(day) OVER (PARTITION BY advertiser_id ORDER BY day) - 1 AS gap_end,
    (gap_end - day)::INTEGER AS n_days
FROM (SELECT DISTINCT advertiser_id, period::DATE AS day FROM facts)
QUALIFY n_days > 0
