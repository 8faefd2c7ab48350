SELECT * EXCLUDE (created_at, updated_at) FROM actor
