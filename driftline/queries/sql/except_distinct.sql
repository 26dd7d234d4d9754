-- with: loaded, exported
SELECT * FROM loaded EXCEPT SELECT * FROM exported
