import os

from wordloom.session import passing_table, shared_dir


def test_passing_table_leaves_nothing_behind(spark):
    with passing_table(spark.range(5), "passing") as table:
        assert table.count() == 5
    root = shared_dir(spark).removeprefix("file:")
    assert not [name for name in os.listdir(root) if name.startswith("wordloom-passing-")]
