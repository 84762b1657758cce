-- with: raw = rows_reaching_the_fact, fact_observations
SELECT * FROM fact_observations
