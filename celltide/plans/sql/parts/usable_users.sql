SELECT user_id, features::DOUBLE[] AS features FROM user_factors
WHERE len(features) = 8 AND len(list_filter(features, lambda x: isfinite(x))) = 8
