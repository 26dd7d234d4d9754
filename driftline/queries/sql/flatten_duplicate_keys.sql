-- with: staged_flat
SELECT *
FROM (SELECT messageid, type, event, accountid, sentat, traits FROM staged_flat)
JOIN (SELECT messageid, COLUMNS('^(context|properties)_') FROM staged_flat) USING (messageid)
