"""Tests that a forest too large for a single broadcast is read in chunks."""

from fleetlife.operators import votes


def test_chunks_are_read_from_disjoint_files(spark):
    split_exprs = (
        f"-1 {name}" for name in ("left_pos", "right_pos", "feature_nr", "threshold")
    )
    other_exprs = "0 node_pos", "0 piece_pos", "false is_cut", "1D mean_label"
    nodes = spark.range(5).selectExpr("id tree_id", *split_exprs, *other_exprs)
    chunks = [
        chunk.selectExpr("tree_id", "input_file_name() file").collect()
        for chunk in votes._iter_tree_chunks(nodes, 2)
    ]
    assert sorted(row.tree_id for chunk in chunks for row in chunk) == list(range(5))
    files = [{row.file for row in chunk} for chunk in chunks]
    assert len(set.union(*files)) == sum(map(len, files)) >= 3
