-- uses: target_fields
SELECT t.* REPLACE (
    if(target_type = 'absolute reduction', 'absolute_reduction', target_type) AS target_type,
    checked['target_value']::DOUBLE AS target_value,
    checked['baseline_year']::INTEGER AS baseline_year,
    checked['target_year']::INTEGER AS target_year)
FROM target_fields t JOIN package_records USING (line_id)
