WITH RECURSIVE trips AS (
    SELECT translate(trim(dispatching_base_num, ' '),
                     'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS sender,
           translate(trim(affiliated_base_number, ' '),
                     'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS home
    FROM fhv_tripdata
),
links AS (SELECT sender AS one, home AS other FROM trips UNION SELECT home, sender FROM trips),
reached AS (
    SELECT DISTINCT one AS base_num, one AS peer FROM links WHERE one <> ''
    UNION
    SELECT base_num, other FROM reached JOIN links ON one = peer WHERE other <> ''
)
SELECT base_num, min(peer) AS network_id, count(*) AS network_size,
       (SELECT count(*) FROM trips WHERE sender = base_num) AS dispatched_trips
FROM reached
GROUP BY base_num
