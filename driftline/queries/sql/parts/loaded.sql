-- The exported columns of the loaded table, as text.
SELECT
    messageid, type, event, userid, context_page_path, context_page_title,
    context_screen_width::varchar AS context_screen_width
FROM loaded_messages
