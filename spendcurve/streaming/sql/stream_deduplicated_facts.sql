SELECT DISTINCT record_id, advertiser_id, period, channel, cost + 0 AS cost, roi + 0 AS roi, revenue
FROM facts
