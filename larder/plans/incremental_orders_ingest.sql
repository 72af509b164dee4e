-- needs: dedup_rows
-- The order store after every landed file: the distinct orders.
SELECT * FROM dedup_rows
