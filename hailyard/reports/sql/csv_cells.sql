-- Every field of every line of the raw files, with its column's name and the types that it is valid as.
WITH lines AS (
    SELECT filename, line_no, regexp_replace(line_text, '\r$', '') AS line FROM trip_file_lines
),
headers AS (SELECT filename, string_split(line, ',') AS names FROM lines WHERE line_no = 1),
cells AS (
    SELECT filename, line_no, line, len(string_split(line, ',')) AS width,
           unnest(string_split(line, ',')) AS field, generate_subscripts(string_split(line, ','), 1) AS column_no
    FROM lines
)
SELECT cells.*, names[column_no] AS column_name, len(names) AS header_width,
       regexp_full_match(field, '-?[0-9]{1,9}') AS is_integer,
       is_integer OR regexp_full_match(field, '-?[0-9]{0,9}\.[0-9]{1,6}') AS is_number,
       coalesce(length(field) = 19 AND try_cast(field AS TIMESTAMP)::VARCHAR = field, false) AS is_time
FROM cells
JOIN headers USING (filename)
