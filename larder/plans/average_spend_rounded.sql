-- needs: average_spend
-- The mean spend rounded to whole dollars, halves to even.
SELECT CAST(round_even(avg_spent, 0) AS BIGINT) AS avg_spent_rounded FROM average_spend
