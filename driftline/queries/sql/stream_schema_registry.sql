-- with: members
SELECT path, kind, count(*) AS occurrences, min(arrived_at) AS first_seen, max(arrived_at) AS last_seen
FROM members
WHERE source = 'partner_records'
GROUP BY ALL
