-- The item-level sales fact.
SELECT * FROM fact
