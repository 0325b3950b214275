SELECT
    advertiser_id, period,
    sum(if(channel = 'Affiliate', exact_cost, 0))::DOUBLE AS affiliate,
    sum(if(channel = 'Display', exact_cost, 0))::DOUBLE AS display,
    sum(if(channel = 'Email', exact_cost, 0))::DOUBLE AS email,
    sum(if(channel = 'Search', exact_cost, 0))::DOUBLE AS search,
    sum(if(channel = 'Social', exact_cost, 0))::DOUBLE AS social,
    sum(if(channel = 'Video', exact_cost, 0))::DOUBLE AS video,
    sum(if(channel IN ('Affiliate', 'Display', 'Email', 'Search', 'Social', 'Video'),
        0, exact_cost))::DOUBLE AS other_spend,
    sum(exact_revenue)::DOUBLE AS revenue
FROM facts
GROUP BY ALL
