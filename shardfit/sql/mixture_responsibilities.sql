WITH r AS (SELECT DISTINCT ON (reading_id) * FROM measurements ORDER BY reading_id),
cr AS (SELECT * FROM r WHERE value IS NOT NULL AND NOT isnan(value)),
st AS (SELECT series, count(*) AS n, avg(value) AS mu, stddev_pop(value) AS sd FROM cr GROUP BY series HAVING min(value) < max(value)),
lw AS (SELECT cr.reading_id, cr.series, cr.value, st.n, st.mu, st.sd,
              ln(0.3) - ln(st.sd) - 0.5 * pow((cr.value - st.mu) / st.sd, 2) AS l1,
              ln(0.3) - ln(st.sd) - 0.5 * pow((cr.value - (st.mu - 1)) / st.sd, 2) AS l2,
              ln(0.4) - ln(st.sd) - 0.5 * pow((cr.value - (st.mu + 1)) / st.sd, 2) AS l3
       FROM cr JOIN st USING (series)),
g AS (SELECT *, exp(l1 - greatest(l1, l2, l3)) AS e1, exp(l2 - greatest(l1, l2, l3)) AS e2,
             exp(l3 - greatest(l1, l2, l3)) AS e3 FROM lw),
gg AS (SELECT reading_id, series, value, n, mu, sd, e1 / (e1 + e2 + e3) AS g1, e2 / (e1 + e2 + e3) AS g2,
              e3 / (e1 + e2 + e3) AS g3 FROM g)
SELECT reading_id, series, 1 AS component, g1 AS gamma FROM gg
UNION ALL SELECT reading_id, series, 2, g2 FROM gg
UNION ALL SELECT reading_id, series, 3, g3 FROM gg
