-- needs: table_customer_stats
-- Mean reported spend with each statistics row counted once.
SELECT CAST(sum(total_spent) AS DOUBLE) / count(total_spent) AS avg_spent
FROM table_customer_stats
