-- Twice the time halfway between the first and the last web record, in microseconds.
SELECT epoch_us(min(arrived_at)) + epoch_us(max(arrived_at)) AS doubled FROM web_records
