WITH trips AS (${streaming/decoded_trips})
${streaming/sessions_of_trips}
