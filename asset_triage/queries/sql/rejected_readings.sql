SELECT reading_id, device_id, delivered_on, field AS bad_field, fault AS reason, raw_value
FROM judged_fields JOIN parsed_readings USING (row_no)
WHERE fault IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY field_no) = 1
