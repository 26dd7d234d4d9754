-- The staged rows that have a key, with the leaves of context and properties beside their parents.
SELECT
    * EXCLUDE (_metadata),
    context.device.model AS context_device_model,
    context.device.os.name AS context_device_os_name,
    context.device.os.version AS context_device_os_version,
    context.locale AS context_locale,
    context.page.path AS context_page_path,
    context.page.title AS context_page_title,
    context.tags AS context_tags,
    properties.gift AS properties_gift,
    properties.products AS properties_products,
    properties.quantity AS properties_quantity,
    properties.revenue AS properties_revenue
FROM staged_messages
WHERE messageid IS NOT NULL
