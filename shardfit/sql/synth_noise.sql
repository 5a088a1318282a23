WITH ids AS (SELECT DISTINCT obs_id FROM observations)
SELECT obs_id, CASE WHEN (((('0x' || substr(md5('3000:' || CAST(obs_id AS VARCHAR)), 1, 13))::BIGINT)::DOUBLE + 0.5) / 4503599627370496.0) > 0.5 THEN 1.0 ELSE 0.0 END AS label,
       [(((('0x' || substr(md5('3001:' || CAST(obs_id AS VARCHAR)), 1, 13))::BIGINT)::DOUBLE + 0.5) / 4503599627370496.0), (((('0x' || substr(md5('3002:' || CAST(obs_id AS VARCHAR)), 1, 13))::BIGINT)::DOUBLE + 0.5) / 4503599627370496.0), (((('0x' || substr(md5('3003:' || CAST(obs_id AS VARCHAR)), 1, 13))::BIGINT)::DOUBLE + 0.5) / 4503599627370496.0), (((('0x' || substr(md5('3004:' || CAST(obs_id AS VARCHAR)), 1, 13))::BIGINT)::DOUBLE + 0.5) / 4503599627370496.0), (((('0x' || substr(md5('3005:' || CAST(obs_id AS VARCHAR)), 1, 13))::BIGINT)::DOUBLE + 0.5) / 4503599627370496.0)] AS features
FROM ids
