WITH $history
SELECT * FROM history WHERE log_date BETWEEN DATE '2024-12-20' AND DATE '2025-01-10'
