SELECT record_id, cost, floored_roi, revenue
FROM parsed
