SELECT * FROM targets WHERE target_value > 0 AND target_value <= 100 AND isfinite(target_value)
QUALIFY row_number() OVER (PARTITION BY actor_id, target_year ORDER BY created_at DESC, id DESC) = 1
