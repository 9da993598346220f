-- Trimmed, upper-cased item names.
SELECT item_id, upper(trim(item_name)) AS label FROM menu
