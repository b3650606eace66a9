WITH paths AS (
    SELECT conv_id,
        list((role, text) ORDER BY turn NULLS FIRST, sha256(concat_ws(':', strlen(role), role, text))) AS path
    FROM (SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations)
    WHERE conv_id IS NOT NULL GROUP BY conv_id
),
nodes AS (
    SELECT path[1:depth] AS prefix, depth, min(conv_id) AS least_id, count(*) AS n_convs,
        sha256(coalesce(string_agg(conv_id, ',' ORDER BY conv_id) FILTER (depth = len(path)), '')) AS ends_sha256
    FROM (SELECT *, unnest(range(len(path) + 1)) AS depth FROM paths) GROUP BY 1, 2
),
children AS (SELECT prefix[1:depth - 1] AS prefix, count(*) AS n_children FROM nodes WHERE depth > 0 GROUP BY 1),
subtrees AS (
    SELECT prefix[1:above] AS prefix, count(*) FILTER (n_children IS NULL) AS n_leaves,
        sum((n_convs - 1) * coalesce(strlen(prefix[depth][2]), 0))::BIGINT AS saved_tokens
    FROM (SELECT *, unnest(range(depth + 1)) AS above FROM nodes LEFT JOIN children USING (prefix)) GROUP BY 1
)
SELECT node.least_id AS conv_id, node.depth, parent.least_id AS parent_conv_id, node.n_convs,
    coalesce(n_children, 0) AS n_children, n_leaves, saved_tokens, node.ends_sha256
FROM nodes node
JOIN subtrees ON subtrees.prefix = node.prefix
LEFT JOIN children ON children.prefix = node.prefix
LEFT JOIN nodes parent ON parent.depth = node.depth - 1 AND parent.prefix = node.prefix[1:node.depth - 1]
