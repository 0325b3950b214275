SELECT
    period, channel,
    count(*) AS n_facts,
    sum(exact_cost)::DOUBLE AS total_spend,
    sum(exact_revenue)::DOUBLE AS total_revenue,
    max(received_at) AS last_received_at
FROM facts
GROUP BY ALL
