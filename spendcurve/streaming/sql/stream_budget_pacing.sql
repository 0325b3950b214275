WITH requests AS (
    SELECT * REPLACE (coalesce(budget, 1000000) AS budget)
    FROM budget_requests
    WHERE start_date <= end_date AND coalesce(budget, 0) >= 0
), days AS (
    SELECT
        request_id, period::DATE AS day, count(*) AS facts_of_day, sum(exact_cost) AS day_spend,
        sum(sum(exact_cost)) OVER (PARTITION BY request_id ORDER BY day) AS so_far
    FROM requests
    JOIN facts USING (advertiser_id)
    WHERE day BETWEEN start_date AND end_date
    GROUP BY request_id, day
)
SELECT
    request_id, budget,
    coalesce(sum(facts_of_day), 0)::BIGINT AS n_facts,
    coalesce(sum(day_spend), 0)::DOUBLE AS spend,
    min(day) FILTER (so_far > budget + 0.005) AS overrun_date
FROM requests
LEFT JOIN days USING (request_id)
GROUP BY ALL
