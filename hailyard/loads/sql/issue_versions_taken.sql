SELECT *
FROM issue_versions v
WHERE issue_state = 'open'
  AND updated_at >= (SELECT min(poll_date) - 30 FROM issue_versions)
  AND updated_at >= ALL (SELECT updated_at FROM issue_versions WHERE issue_state = 'open' AND poll_date < v.poll_date)
