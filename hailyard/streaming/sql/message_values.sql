-- One row per key of every message that is a JSON object; an empty object has one row without a key.
WITH objects AS (
    SELECT topic, partition_no, msg_offset, appended_at, CASE WHEN json_valid(payload) THEN payload::JSON END AS object
    FROM topic_messages
),
members AS (
    SELECT * EXCLUDE (object), json_extract(object, key) AS value
    FROM (SELECT *, unnest(list_append(json_keys(object), NULL)) AS key FROM objects WHERE json_type(object) = 'OBJECT')
)
SELECT *, ${loads/readable_forms}
FROM members
