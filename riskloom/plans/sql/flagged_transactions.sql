-- Typed transactions with the facts that rules and models test, none of them null.
-- uses: typed_transactions
SELECT t.*,
       DATE '2025-06-30' - transaction_date AS days_old,
       coalesce(transaction_amount > 10000, false) AS is_large,
       coalesce(transaction_amount > 10000 AND transaction_type = 'Withdrawal', false) AS is_large_withdrawal,
       coalesce(origin_country <> destination_country, true) AS is_abroad,
       coalesce(o.risk_level = 'High', false) AS from_high_risk,
       coalesce(d.risk_level = 'High', false) AS to_high_risk
FROM typed_transactions t
LEFT JOIN country_ratings o ON o.country = origin_country
LEFT JOIN country_ratings d ON d.country = destination_country
