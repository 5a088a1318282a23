WITH r AS (SELECT DISTINCT ON (reading_id) * FROM measurements ORDER BY reading_id),
cr AS (SELECT * FROM r WHERE value IS NOT NULL AND NOT isnan(value))
SELECT series, count(*)::BIGINT AS n, avg(value) AS mean,
       CASE WHEN min(value) = max(value) THEN 0.0 ELSE stddev_pop(value) END AS stddev
FROM cr GROUP BY series
