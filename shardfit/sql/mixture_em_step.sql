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
              e3 / (e1 + e2 + e3) AS g3 FROM g),
s AS (SELECT series, any_value(n) AS n, any_value(mu) AS mu, any_value(sd) AS sd,
             sum(g1) a1, sum(g1 * (value - mu)) b1, sum(g1 * pow(value - mu, 2)) c1,
             sum(g2) a2, sum(g2 * (value - mu + 1)) b2, sum(g2 * pow(value - mu + 1, 2)) c2,
             sum(g3) a3, sum(g3 * (value - mu - 1)) b3, sum(g3 * pow(value - mu - 1, 2)) c3 FROM gg GROUP BY series),
p AS (SELECT series, n, mu, sd,
             a1 / n AS w1, mu + b1 / a1 AS m1, sqrt(greatest(c1 / a1 - pow(b1 / a1, 2), 0)) AS s1,
             a2 / n AS w2, mu - 1 + b2 / a2 AS m2, sqrt(greatest(c2 / a2 - pow(b2 / a2, 2), 0)) AS s2,
             a3 / n AS w3, mu + 1 + b3 / a3 AS m3, sqrt(greatest(c3 / a3 - pow(b3 / a3, 2), 0)) AS s3 FROM s),
q AS (SELECT *, abs(m1 - mu) + abs(s1 - sd) + abs(m2 - (mu - 1)) + abs(s2 - sd) + abs(m3 - (mu + 1)) + abs(s3 - sd) AS change FROM p)
SELECT series, 1 AS component, w1 AS weight, m1 AS mean, s1 AS stddev, change FROM q
UNION ALL SELECT series, 2, w2, m2, s2, change FROM q
UNION ALL SELECT series, 3, w3, m3, s3, change FROM q
