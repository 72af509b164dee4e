-- Distinct rows of the supplied customer statistics.
SELECT DISTINCT customer_id, total_orders, total_items, total_spent FROM guest_stats
