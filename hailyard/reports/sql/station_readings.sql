WITH documents AS (
    SELECT snapshot_id, CASE WHEN json_valid(body) THEN body::JSON END AS document FROM station_feed
),
elements AS (
    SELECT snapshot_id, (document ->> 'last_updated')::BIGINT AS last_updated,
           unnest(document -> '$.data.stations[*]') AS s,
           generate_subscripts(document -> '$.data.stations[*]', 1) AS place
    FROM documents
)
SELECT snapshot_id, last_updated, place, s ->> 'station_id' AS station_id,
       (s ->> 'num_bikes_available')::INTEGER AS num_bikes_available,
       (s ->> 'num_bikes_disabled')::INTEGER AS num_bikes_disabled,
       (s ->> 'num_docks_available')::INTEGER AS num_docks_available,
       (s ->> 'num_docks_disabled')::INTEGER AS num_docks_disabled,
       (s ->> 'is_installed')::INTEGER AS is_installed,
       (s ->> 'is_renting')::INTEGER AS is_renting,
       (s ->> 'is_returning')::INTEGER AS is_returning,
       (s ->> 'last_reported')::BIGINT AS last_reported,
       (s ->> 'eightd_has_available_keys')::BOOLEAN AS eightd_has_available_keys,
       (s ->> 'is_charging')::BOOLEAN AS is_charging
FROM elements
