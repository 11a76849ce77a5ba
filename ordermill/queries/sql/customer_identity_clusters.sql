WITH RECURSIVE holders AS (
    SELECT DISTINCT customer_id, customer_unique_id AS person
    FROM src_customers WHERE customer_unique_id IS NOT NULL
), reach(person, other) AS (
    SELECT person, person FROM holders
    UNION
    SELECT reach.person, b.person
    FROM reach JOIN holders a ON a.person = other JOIN holders b USING (customer_id)
), clusters AS (
    SELECT person, min(other) AS cluster_id FROM reach GROUP BY ALL
), sizes AS (
    SELECT cluster_id, count(DISTINCT person) AS cluster_size,
           count(DISTINCT customer_id) AS record_count
    FROM clusters JOIN holders USING (person)
    GROUP BY ALL
)
SELECT person AS customer_unique_id, cluster_id, cluster_size, record_count
FROM clusters JOIN sizes USING (cluster_id)
