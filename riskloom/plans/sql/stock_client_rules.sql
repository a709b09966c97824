-- The stock client rules in order.
SELECT *, label || '(' || weight || ')' AS explanation
FROM (VALUES (1, 'Unverified KYC', 0.7::DOUBLE),
             (2, 'Multiple Failed Transactions', 0.6),
             (3, 'Frequent Large Transactions', 0.7),
             (4, 'Document Verification Failed', 0.85),
             (5, 'Frequent cross-border transactions', 0.6),
             (6, 'Transactions to high-risk countries', 0.9)) AS rules (rule_no, label, weight)
