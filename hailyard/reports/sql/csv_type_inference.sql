SELECT filename, column_no::INTEGER AS column_no, column_name,
       count(*) FILTER (line_no > 1 AND field <> '') AS filled_values,
       count(*) FILTER (line_no > 1 AND is_integer) AS integer_values,
       count(*) FILTER (line_no > 1 AND is_number) AS number_values,
       count(*) FILTER (line_no > 1 AND is_time) AS time_values,
       CASE filled_values
           WHEN 0 THEN 'text' WHEN integer_values THEN 'integer' WHEN number_values THEN 'number'
           WHEN time_values THEN 'time' ELSE 'text'
       END AS inferred_type
FROM (${reports/csv_cells})
WHERE width = header_width
GROUP BY filename, column_no, column_name
