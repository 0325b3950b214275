-- Every campaign row with its text read: null where a field is missing or unusable.
WITH tokens AS (
    SELECT ['', 'NA', 'N/A', 'n/a', '#NA', '#N/A', '#N/A N/A', '<NA>', 'NULL', 'null', 'None',
            'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'] AS missing
), numbers AS (
    SELECT
        *,
        regexp_replace(acquisition_cost, '[$,]', '', 'g') AS bare_cost,
        CASE WHEN regexp_full_match(bare_cost, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN TRY_CAST(bare_cost AS DOUBLE) END AS any_cost,
        CASE WHEN regexp_full_match(roi, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN TRY_CAST(roi AS DOUBLE) END AS any_roi,
        (SELECT missing FROM tokens) AS missing
    FROM campaigns
)
SELECT
    * EXCLUDE (bare_cost, any_cost, any_roi, missing),
    CASE WHEN regexp_full_match(campaign_date, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3])(:[0-5]\d){2})?')
            AND campaign_date NOT LIKE '0000%'
        THEN TRY_CAST(campaign_date AS TIMESTAMP) END AS period,
    CASE WHEN NOT list_contains(missing, channel_used) THEN channel_used END AS channel,
    CASE WHEN isfinite(any_cost) THEN any_cost END AS cost,
    CASE WHEN isfinite(any_roi) THEN any_roi END AS stated_roi,
    CASE WHEN stated_roi < -1 THEN -1 ELSE stated_roi END AS floored_roi,
    cost * (1 + floored_roi) AS revenue,
    cost IS NULL AND NOT list_contains(missing, coalesce(acquisition_cost, '')) AS malformed_cost,
    stated_roi IS NULL AND NOT list_contains(missing, coalesce(roi, '')) AS malformed_roi,
    list_contains(missing, coalesce(campaign_date, '')) AS missing_date,
    period IS NOT NULL AND channel IS NOT NULL AND revenue IS NOT NULL AS usable
FROM numbers
