SELECT record_id, acquisition_cost, cost, malformed_cost AS malformed
FROM parsed
