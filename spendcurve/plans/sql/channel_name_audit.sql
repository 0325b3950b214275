WITH spellings AS (
    SELECT
        channel,
        count(*) AS n_facts,
        count(DISTINCT advertiser_id) AS n_advertisers,
        sum(exact_cost)::DOUBLE AS spend
    FROM facts
    GROUP BY channel
), matches AS (
    SELECT s.*, bool_or(c.channel = s.channel) AS exact, min(c.channel) AS variant
    FROM spellings s
    LEFT JOIN channel_catalog c
        ON translate(trim(c.channel, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
         = translate(trim(s.channel, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    GROUP BY ALL
)
SELECT
    channel,
    CASE WHEN exact THEN 'exact' WHEN NOT exact THEN 'variant' ELSE 'unknown' END AS match_kind,
    CASE WHEN exact THEN channel ELSE variant END AS catalog_channel,
    n_facts, n_advertisers, spend
FROM matches
