SELECT table_name, field,
       count(*) AS row_count,
       count(*) FILTER (fault = 'missing') AS missing_count,
       count(*) FILTER (fault = 'not_a_number') AS not_number_count,
       count(*) FILTER (fault = 'out_of_range') AS out_of_range_count,
       count(*) FILTER (fault IS NULL) AS usable_count,
       min(number) FILTER (fault IS NULL) AS min_value,
       max(number) FILTER (fault IS NULL) AS max_value
FROM judged_fields
GROUP BY ALL
