SELECT *
FROM (${streaming/stream_route_sessions})
WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
ORDER BY trip_count DESC, session_end - session_start DESC, session_start, pulocationid, dolocationid
LIMIT 1
