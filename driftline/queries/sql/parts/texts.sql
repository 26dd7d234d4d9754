-- with: records
-- The text of every record and archived line. Bytes that are not UTF-8 are cut into the longest
-- beginnings of characters, and each that is incomplete becomes U+FFFD.
SELECT
    stream_name AS source,
    * EXCLUDE (stream_name),
    coalesce(try(decode(payload)), array_to_string(list_transform(
        regexp_extract_all(
            hex(payload),
            '(?:C[2-9A-F]|D.)[89AB].'
                || '|(?:E0[AB].|E[1-9ABCEF][89AB].|ED[89].)(?:[89AB].)?'
                || '|(?:F0[9AB].|F[1-3][89AB].|F48.)(?:[89AB].){0,2}'
                || '|..'
        ),
        lambda piece: coalesce(try(decode(unhex(piece))), chr(65533))
    ), '')) AS text
FROM records
UNION ALL BY NAME
SELECT 'archive_lines' AS source, * EXCLUDE (line), line AS text FROM archive_lines
