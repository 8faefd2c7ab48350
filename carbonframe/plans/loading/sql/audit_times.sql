-- uses: package_records
SELECT line_id, checked['created_at']::TIMESTAMP AT TIME ZONE 'UTC' AS created_at,
       checked['updated_at']::TIMESTAMP AT TIME ZONE 'UTC' AS updated_at
FROM package_records WHERE table_name = 'emissions'
