SELECT record_id, roi, stated_roi, floored_roi
FROM parsed
