-- A select list: what the JSON value `value` is when read as text, number, integer and time.
value ->> '$' AS as_text,
CASE WHEN (json_type(value) = 'DOUBLE' AND isfinite(try_cast(as_text AS DOUBLE)))
          OR regexp_full_match(as_text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *')
     THEN try_cast(trim(as_text) AS DOUBLE)
END AS as_number,
CASE WHEN as_number = trunc(as_number) THEN try_cast(as_number AS INTEGER) END AS as_integer,
CASE WHEN length(as_text) = 19 AND try_cast(as_text AS TIMESTAMP)::VARCHAR = as_text
     THEN try_cast(as_text AS TIMESTAMP)
END AS as_time
