SELECT DISTINCT * FROM manifest_keys
QUALIFY registered_at = max(registered_at) OVER (PARTITION BY filename)
