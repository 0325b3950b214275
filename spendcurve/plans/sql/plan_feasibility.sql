WITH requests AS (
    SELECT request_id, coalesce(budget, 1000000) AS amount, 1e-9 * greatest(amount, 1) AS leeway
    FROM budget_requests
)
SELECT
    request_id,
    amount AS budget,
    count(line_id) AS n_lines,
    coalesce(sum(planned_spend::DECIMAL(38, 6)), 0)::DOUBLE AS total_spend,
    round_even(round((amount - total_spend) * 100, 4), 0) / 100 + 0 AS slack,
    count(line_id) - count(*) FILTER (planned_spend BETWEEN -leeway AND amount + leeway)
        AS n_out_of_bounds,
    amount >= 0 AND n_out_of_bounds = 0 AND total_spend <= amount + leeway AS success
FROM requests
LEFT JOIN plan_lines USING (request_id)
GROUP BY request_id, amount, leeway
