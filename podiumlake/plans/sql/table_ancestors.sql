-- Each table with every table that it is built from, directly or not.
WITH RECURSIVE ancestry (table_name, ancestor) AS (
    SELECT table_name, unnest(parents) FROM table_lineage
    UNION
    SELECT ancestry.table_name, unnest(parents) FROM ancestry JOIN table_lineage AS up ON up.table_name = ancestor
)
SELECT * FROM ancestry
