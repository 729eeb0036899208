SELECT test_data, event_timestamp
FROM (${streaming/decoded_events})
