SELECT count(*) AS n_rows, (SELECT count(*) FROM (DESCRIBE campaigns))::INTEGER AS n_cols
FROM campaigns
