SELECT DISTINCT ON (id) id, issue_number, poll_date, issue_state, title, updated_at
FROM issue_versions
ORDER BY poll_date DESC, updated_at DESC, title DESC NULLS LAST, issue_state DESC, issue_number DESC
