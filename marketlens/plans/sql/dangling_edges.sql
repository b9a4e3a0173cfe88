-- uses: graph_nodes, message_edges, user_edges
WITH edges AS (
  SELECT DISTINCT edge_type, src, dst FROM (SELECT edge_type, src, dst FROM message_edges UNION ALL SELECT edge_type, src, dst FROM user_edges)
),
ends AS (
  SELECT * FROM (VALUES ('SENT_TO', 'message', 'client'), ('DO_BEHAVIOR', 'client', 'message'),
                        ('BELONGS_TO', 'message', 'campaign'), ('FRIENDSHIP', 'user', 'user'),
                        ('OWNS', 'user', 'client'), ('INTERACTED_WITH', 'user', 'product')) t(edge_type, start_label, end_label)
)
SELECT e.edge_type, e.src, e.dst,
       CASE WHEN s.node_id IS NULL AND d.node_id IS NULL THEN 'both' WHEN s.node_id IS NULL THEN 'start' ELSE 'end' END AS missing
FROM edges e JOIN ends x USING (edge_type)
LEFT JOIN graph_nodes s ON s.label = x.start_label AND s.node_id = e.src
LEFT JOIN graph_nodes d ON d.label = x.end_label AND d.node_id = e.dst
WHERE s.node_id IS NULL OR d.node_id IS NULL
