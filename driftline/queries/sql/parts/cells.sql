-- with: members
-- The values that go into columns when each message's context and properties are flattened by their own shape.
SELECT *
FROM members
WHERE messageid IS NOT NULL
    AND names[1] <> '_metadata'
    AND kind <> 'null'
    AND if(names[1] IN ('context', 'properties'), kind <> 'object', len(names) = 1)
