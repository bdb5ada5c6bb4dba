WITH RECURSIVE holding AS (
    SELECT DISTINCT customer_id, customer_unique_id FROM shop_customers WHERE customer_id IS NOT NULL
), link AS (
    SELECT DISTINCT a.customer_id AS one, b.customer_id AS other
    FROM holding a JOIN holding b USING (customer_unique_id)
), reach(customer_id, reached) AS (
    SELECT customer_id, customer_id FROM holding
    UNION
    SELECT other, reached FROM reach JOIN link ON one = customer_id WHERE reached < other
), member AS (
    SELECT customer_id, min(reached) AS group_id FROM reach GROUP BY ALL
)
SELECT * FROM member
JOIN (SELECT group_id, count(DISTINCT customer_id) AS n_accounts, count(DISTINCT customer_unique_id) AS n_person_ids
      FROM member JOIN holding USING (customer_id) GROUP BY ALL) USING (group_id)
