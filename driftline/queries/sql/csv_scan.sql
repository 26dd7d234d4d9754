-- with: exported
SELECT * FROM exported
