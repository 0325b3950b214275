SELECT
    record_id, advertiser_id, campaign_date, channel_used, acquisition_cost, roi,
    CASE
        WHEN malformed_cost THEN 'malformed_cost'
        WHEN malformed_roi THEN 'malformed_roi'
        WHEN missing_date THEN 'missing_date'
        WHEN period IS NULL THEN 'bad_date'
        WHEN channel IS NULL THEN 'missing_channel'
        WHEN cost IS NULL THEN 'missing_cost'
        ELSE 'missing_roi'
    END AS reason,
    malformed_cost OR malformed_roi AS fatal
FROM parsed
WHERE NOT usable
