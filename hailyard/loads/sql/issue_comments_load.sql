WITH parents AS (SELECT issue_number, min(id) AS _issues_id FROM (${loads/issue_versions_taken}) GROUP BY issue_number)
SELECT DISTINCT ON (id) id, _issues_id, issue_number, author.login AS author__login, body, updated_at
FROM issue_comments
JOIN parents USING (issue_number)
ORDER BY updated_at DESC, body DESC NULLS LAST, author__login DESC NULLS LAST, issue_number DESC
