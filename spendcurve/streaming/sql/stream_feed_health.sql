SELECT
    received_at::DATE AS received_date,
    count(*) AS n_rows,
    count(*) FILTER (usable) AS n_facts,
    count(*) FILTER (malformed_cost OR malformed_roi) AS n_malformed,
    n_rows - n_facts - n_malformed AS n_incomplete,
    count(*) FILTER (late) AS n_late,
    coalesce(sum(cost::DECIMAL(38, 6)) FILTER (late), 0)::DOUBLE AS late_spend
FROM (SELECT *, usable AND received_at::DATE > period::DATE + 3 AS late FROM parsed)
GROUP BY received_date
