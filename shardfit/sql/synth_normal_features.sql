WITH ids AS (SELECT DISTINCT obs_id FROM observations)
SELECT obs_id, [sqrt(-2 * ln((((('0x' || substr(md5('1001:' || CAST(obs_id AS VARCHAR)), 1, 13))::BIGINT)::DOUBLE + 0.5) / 4503599627370496.0))) * cos(2 * pi() * (((('0x' || substr(md5('2001:' || CAST(obs_id AS VARCHAR)), 1, 13))::BIGINT)::DOUBLE + 0.5) / 4503599627370496.0)), sqrt(-2 * ln((((('0x' || substr(md5('1002:' || CAST(obs_id AS VARCHAR)), 1, 13))::BIGINT)::DOUBLE + 0.5) / 4503599627370496.0))) * cos(2 * pi() * (((('0x' || substr(md5('2002:' || CAST(obs_id AS VARCHAR)), 1, 13))::BIGINT)::DOUBLE + 0.5) / 4503599627370496.0)), sqrt(-2 * ln((((('0x' || substr(md5('1003:' || CAST(obs_id AS VARCHAR)), 1, 13))::BIGINT)::DOUBLE + 0.5) / 4503599627370496.0))) * cos(2 * pi() * (((('0x' || substr(md5('2003:' || CAST(obs_id AS VARCHAR)), 1, 13))::BIGINT)::DOUBLE + 0.5) / 4503599627370496.0)), sqrt(-2 * ln((((('0x' || substr(md5('1004:' || CAST(obs_id AS VARCHAR)), 1, 13))::BIGINT)::DOUBLE + 0.5) / 4503599627370496.0))) * cos(2 * pi() * (((('0x' || substr(md5('2004:' || CAST(obs_id AS VARCHAR)), 1, 13))::BIGINT)::DOUBLE + 0.5) / 4503599627370496.0)), sqrt(-2 * ln((((('0x' || substr(md5('1005:' || CAST(obs_id AS VARCHAR)), 1, 13))::BIGINT)::DOUBLE + 0.5) / 4503599627370496.0))) * cos(2 * pi() * (((('0x' || substr(md5('2005:' || CAST(obs_id AS VARCHAR)), 1, 13))::BIGINT)::DOUBLE + 0.5) / 4503599627370496.0))] AS features FROM ids
