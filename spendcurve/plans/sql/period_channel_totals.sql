SELECT
    advertiser_id, period, channel,
    count(*) AS n_facts,
    sum(exact_cost)::DOUBLE AS total_spend,
    sum(exact_revenue)::DOUBLE AS total_revenue
FROM facts
GROUP BY ALL
