-- with: unpacked
SELECT * FROM unpacked WHERE messageid IS NOT NULL
