WITH typed AS (
    SELECT DISTINCT seq, amount AS given, method,
        CASE WHEN regexp_full_match(amount, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            THEN try_cast(amount AS DECIMAL(10, 2)) END AS money
    FROM payment_requests
)
SELECT seq, money AS amount, method,
    CASE WHEN given IS NOT NULL AND money IS NULL THEN 'type' WHEN given IS NULL OR method IS NULL THEN 'not_null'
        WHEN money <= 0 THEN 'check' END AS fault
FROM typed
