SELECT * EXCLUDE (partition_no, msg_offset, appended_at)
FROM (${streaming/decoded_trips})
