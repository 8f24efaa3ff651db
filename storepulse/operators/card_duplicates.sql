-- card duplicates
SELECT card_number, MAX(customer_id) AS dedupe_id, COUNT(*) AS duplicate_count
FROM customer_cards GROUP BY card_number HAVING COUNT(*) > 1
