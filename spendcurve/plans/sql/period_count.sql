SELECT count(DISTINCT period) AS n_periods
FROM facts
