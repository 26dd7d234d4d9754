SELECT
    messageid, accountid, sentat,
    context.device.os.name AS os_name,
    context.tags[1] AS first_tag,
    properties.revenue AS revenue,
    properties.gift AS gift,
    len(properties.products)::int AS product_count,
    properties.products[1].sku AS first_sku,
    context IS NOT NULL AS has_context
FROM staged_messages
