from hashlib import sha256

import pytest

from wordloom.llm import merkle_manifest as M


def digest(text):
    return sha256(text.encode()).hexdigest()


def levels(nodes):
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([digest("".join(out[-1][i:i + 8])) for i in range(0, len(out[-1]), 8)])
    return out


def siblings(tree, i):
    out = []
    for nodes in tree[:-1]:
        out += [d for j, d in enumerate(nodes) if j // 8 == i // 8 and j != i]
        i //= 8
    return out


def expected(rows):
    """(id, leaf, subroot, root, proof) of rows (id, group, leaf), by plain Python."""
    groups = {}
    for i, group, leaf in rows:
        groups.setdefault((group is not None, (group or "").encode()), []).append((i is not None, i or 0, leaf, i))
    trees = {g: levels([r[2] for r in sorted(own)]) for g, own in groups.items()}
    top = levels([trees[g][-1][0] for g in sorted(trees)])
    return sorted(((row[3], row[2], trees[g][-1][0], top[-1][0],
                    digest("".join(siblings(trees[g], k) + siblings(top, sorted(trees).index(g)))))
                   for g, own in groups.items() for k, row in enumerate(sorted(own))), key=str)


@pytest.mark.parametrize("depth", [1, 2, 4])
def test_proofs_equal_plain_trees(spark, depth):
    sizes = {"a": 1, None: 9, "": 8, "é": 65, "z": 700, **{f"g{i}": 2 for i in range(9)}}
    rows = [(i * 7 % 1009, group, digest(f"{group} {i}")) for group, n in sizes.items() for i in range(n)]
    rows += [(None, "z", digest("no id")), rows[100], rows[100]]
    df = spark.createDataFrame(rows, "doc_id bigint, lang string, own string").repartition(7)
    got = M.prove_rows(df, "lang", "doc_id", "own", levels=depth).withColumn("proof", M.proof_digest(M.F.col("path"))).collect()
    assert sorted(((r["doc_id"], r["leaf"], r["subroot"], r["root"], r["proof"]) for r in got), key=str) == expected(rows)
    assert all(r["folded_root"] == r["root"] for r in got)


def test_changed_rows_fail(spark):
    df = spark.range(100).selectExpr("id", "'x' lang", "sha2(string(id), 256) own",
                                     "sha2(string(if(id % 10 = 3, -1, id)), 256) received")
    got = M.prove_rows(df, "lang", "id", "own", "received").collect()
    assert {r["id"] for r in got if r["folded_root"] != r["root"]} == set(range(3, 100, 10))


def test_one_row_and_none(spark):
    df = spark.createDataFrame([(5, None, "ab")], "id bigint, lang string, own string")
    (row,) = M.prove_rows(df, "lang", "id", "own").collect()
    assert (row["leaf"], row["subroot"], row["root"], row["path"], row["folded_root"]) == ("ab", "ab", "ab", [], "ab")
    assert M.prove_rows(df.limit(0), "lang", "id", "own").count() == 0


@pytest.mark.parametrize("n", [1, 2, 8, 9, 64, 65, 513, 5000])
def test_positions_follow_completion(n):
    nodes = [(level, i) for level in range(M.height(n) + 1) for i in range(-(-n // 8 ** level))]
    complete = sorted(nodes, key=lambda node: (min((node[1] + 1) * 8 ** node[0], n), node[0]))
    assert [M.log_position(level, i, n) for level, i in complete] == list(range(len(nodes)))


def test_log_holds_every_node_once(spark):
    leaves = spark.range(100).selectExpr("'t' tree", "id", "sha2(string(id), 256) digest", "'' claimed")
    log = [(r["at"], r["digest"]) for r in M.build_trees(leaves, levels=1).log().orderBy("at").collect()]
    tree = levels([digest(str(i)) for i in range(100)])
    assert log == [(i, d) for i, d in sorted((M.log_position(level, i, 100), d) for level, nodes in enumerate(tree)
                                             for i, d in enumerate(nodes))]


def test_record_digest(spark):
    row = spark.createDataFrame([(7, None, "é:")], "a bigint, b string, c string").select(
        M.record_digest(*map(M.F.col, "abc"))).first()
    assert row[0] == digest("1:7-3:é:")
