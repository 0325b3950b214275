SELECT record_id, campaign_date, period
FROM parsed
