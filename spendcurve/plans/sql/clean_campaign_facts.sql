SELECT record_id, advertiser_id, period, channel, cost, roi, revenue
FROM facts
