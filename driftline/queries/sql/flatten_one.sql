-- with: staged_flat
SELECT messageid, type, event, accountid, sentat, properties, traits, COLUMNS('^context_')
FROM staged_flat
