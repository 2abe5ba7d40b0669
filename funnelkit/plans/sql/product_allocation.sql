-- Weight of each (policy, stated label, product) for the labels found in the inputs.
WITH products(product, split) AS (VALUES ('Team', 0.4), ('Share', 0.4), ('Meet', 0.2)),
labels AS (
    SELECT DISTINCT 'exact_strict' AS policy, coalesce(product, 'Not Specified') AS product_stated FROM web_visits
    UNION SELECT DISTINCT 'exact_fallback', replace(product, 'Acme ', '') FROM contacts
    UNION SELECT DISTINCT 'exact_fallback', replace(product, 'Acme ', '') FROM deals
    UNION SELECT DISTINCT 'contains_strict', replace(product, 'Acme ', '') FROM deals
)
SELECT l.policy, l.product_stated, p.product,
       CAST(CASE
           WHEN l.policy = 'exact_strict' THEN
               CASE WHEN l.product_stated = p.product THEN 1
                    WHEN l.product_stated IN ('Team', 'Share', 'Meet') THEN 0
                    WHEN l.product_stated = 'Not Specified' THEN p.split END
           WHEN l.policy = 'exact_fallback' THEN
               CASE WHEN l.product_stated = p.product THEN 1
                    WHEN l.product_stated IN ('Team', 'Share', 'Meet') THEN 0
                    ELSE p.split END
           ELSE
               CASE WHEN contains(lower(l.product_stated), 'team') THEN (p.product = 'Team')::INT
                    WHEN contains(lower(l.product_stated), 'meet') THEN (p.product = 'Meet')::INT
                    WHEN contains(lower(l.product_stated), 'share') THEN (p.product = 'Share')::INT
                    WHEN l.product_stated = 'Not Specified' THEN p.split END
       END AS DECIMAL(5,4)) AS weight
FROM labels l CROSS JOIN products p
