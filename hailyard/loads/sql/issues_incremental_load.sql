SELECT DISTINCT ON (id) id, issue_number, title, updated_at, poll_date
FROM (${loads/issue_versions_taken})
ORDER BY poll_date DESC, updated_at DESC, title DESC NULLS LAST, issue_number DESC
