"""Whole jobs whose results can't be stated in SQL: the Monte Carlo comparison and labelled edges."""

import numpy as np
import pytest

from linkrank.plans import labels


def test_labelled_edges_are_numbered_and_ranked(spark, out_dir):
    lines = ["# from\tto", "A\tB", " A \tb\r", "A\tB\tmore", "", "only", "B\t ", "b\tA"]  # made-up lines
    rows = [("l.tsv", number, line) for number, line in enumerate(lines, 1)]
    spark.createDataFrame(rows, "source_file string, line_no bigint, line string").write.parquet(f"{out_dir}/label_text.parquet")
    edges = labels.encode_labeled_edges(spark, out_dir, f"{out_dir}/encoded").collect()
    assert {row.line_no: (row.src_label, row.dst_label) for row in edges} == {2: ("A", "B"), 3: ("A", "b"), 4: ("A", "B"), 8: ("b", "A")}
    names = {row.id: row.label for row in spark.read.parquet(f"{out_dir}/encoded/dictionary").collect()}
    assert sorted(names.values()) == ["A", "B", "b"]
    assert all((names[row.src_id], names[row.dst_id]) == (row.src_label, row.dst_label) for row in edges)
    assert {row.line_no for row in spark.read.parquet(f"{out_dir}/encoded/quarantine").collect()} == {6, 7}
    ranks = {row.label: row.value for row in labels.labeled_graph_ranks(spark, out_dir).collect()}
    assert ranks.keys() == {"A", "B", "b"}
    assert sum(ranks.values()) == pytest.approx(3)
