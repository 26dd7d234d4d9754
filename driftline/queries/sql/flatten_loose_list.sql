SELECT
    messageid, type, event, accountid, sentat, context, properties,
    traits.address.city AS traits_address_city,
    traits.address.country AS traits_address_country,
    traits.plan AS traits_plan
FROM staged_messages
WHERE messageid IS NOT NULL
