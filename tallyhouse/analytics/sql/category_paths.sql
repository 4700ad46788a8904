WITH RECURSIVE walk AS (
    SELECT *, NULL::VARCHAR AS parent_name, [category_name] AS names FROM categories WHERE parent_category_id IS NULL
    UNION ALL
    SELECT child.*, walk.category_name, list_append(names, child.category_name)
    FROM categories AS child JOIN walk ON child.parent_category_id = walk.category_id
)
SELECT * EXCLUDE (names), len(names)::INTEGER AS level, array_to_string(names, ' > ') AS path FROM walk
