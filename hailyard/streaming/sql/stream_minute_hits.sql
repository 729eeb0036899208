SELECT date_trunc('minute', event_timestamp) AS event_hour, test_data, count(*) AS num_hits
FROM (${streaming/decoded_events})
WHERE event_timestamp IS NOT NULL
GROUP BY ALL
