WITH arrivals AS (
    SELECT
        channel,
        greatest(received_at::DATE - period::DATE, 0)::INTEGER AS delay_days,
        count(*) AS n_facts,
        sum(greatest(exact_cost, 0)) AS exact_spend
    FROM facts
    GROUP BY ALL
)
SELECT
    channel, delay_days, n_facts,
    exact_spend::DOUBLE AS spend,
    sum(n_facts) OVER by_then / sum(n_facts) OVER ever AS facts_share,
    (sum(exact_spend) OVER by_then)::DOUBLE
        / nullif(sum(exact_spend) OVER ever, 0)::DOUBLE AS spend_share
FROM arrivals
WINDOW ever AS (PARTITION BY channel), by_then AS (PARTITION BY channel ORDER BY delay_days)
