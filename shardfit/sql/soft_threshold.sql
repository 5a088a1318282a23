SELECT model_id, list_transform(coefs, lambda v: CASE WHEN abs(v) <= 0.2 THEN 0.0 ELSE v - sign(v) * 0.2 END) AS coefs
FROM models
