"""Graph files keep every value, and hold exactly the edges that the edge queries return."""

from __future__ import annotations

from marketlens import reports
from marketlens.sources.graph_files import load_graph_csv, node_frame, write_graph_csv


def test_values_survive_the_files(spark, tmp_path):
    # Texts made up for the test.
    texts = ["", None, " padded ", "two\nlines", "two\r\nlines", 'a "quoted" word', "back\\slash\\", '\\"', "a,b", '"']
    nodes = spark.createDataFrame(list(enumerate(texts)), "id int, name string")
    write_graph_csv(node_frame(nodes, "id", "thing"), f"{tmp_path}/nodes")
    back, info = load_graph_csv(spark, f"{tmp_path}/nodes")
    assert info["kind"] == "node"
    assert {int(r["id"]): r["name"] for r in back.collect()} == dict(enumerate(texts))


def test_files_hold_the_edges_of_the_queries(spark, odd):
    written = {r["name"]: r["row_count"] for r in reports.load_graph_model(spark, odd).collect()}
    for query in (reports.message_edges, reports.user_edges):
        edges = query(spark, odd)
        assert edges.count() == edges.distinct().count()
        for row in edges.groupBy("edge_type").count().collect():
            assert written[row["edge_type"]] == row["count"], row["edge_type"]
