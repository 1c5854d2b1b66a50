import pytest

from linkrank.sources import edge_lines as SRC

VALID = {"1 2": (1, 2), "1 2 9": (1, 2), "1 2 ": (1, 2), "+1 -2": (1, -2), "007 8": (7, 8),
         "2147483648 1": (2147483648, 1), "1 2 1700000000\r": (1, 2), "-9223372036854775808 0": (-(1 << 63), 0)}
INVALID = ["", "1", " 1 2", "1  2", "1\t2", "1 2\t", "# c", "a b", "1.5 2", "9223372036854775808 1",
           "1 2\r", "n/a 3", "1,2", "follower followed"]


def lines(spark, values):
    rows = [("f.txt", i + 1, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, SRC.EDGE_LINES_SCHEMA)


def test_strict_grammar_accepts_and_rejects(spark):
    df = lines(spark, list(VALID) + INVALID)
    got = {r["value"]: (r["src"], r["dst"]) for r in SRC.classify_lines(df).where("is_edge").collect()}
    assert got == VALID
    bad = {r["value"]: r["reason"] for r in SRC.invalid_lines(df).collect()}
    assert set(bad) == set(INVALID)
    assert all(bad.values())
    assert bad["9223372036854775808 1"] == "out of range"
    assert bad["1\t2"] == bad["1  2"] == "bad separator"


def test_strict_loader_fails_on_first_invalid_line(spark):
    with pytest.raises(SRC.InvalidEdgeLine):
        SRC.load_edge_list_strict(lines(spark, ["1 2", "1\t2"]))
    ok = SRC.load_edge_list_strict(lines(spark, ["1 2", "1 2", "3 3"]))
    assert sorted(map(tuple, ok.collect())) == [(1, 2), (1, 2), (3, 3)]


def test_any_dialect_reader(spark):
    values = ["# header", "   # indented comment", "", "1\t2", "  3 \t 4  ", "5 6 extra", "x 1", "7", "1 2"]
    got = SRC.read_edge_list_any_dialect(lines(spark, values)).collect()
    assert sorted((r["src"], r["dst"]) for r in got) == [(1, 2), (1, 2), (3, 4), (5, 6)]
    bad = {r["value"] for r in SRC.invalid_dialect_lines(lines(spark, values)).collect()}
    assert bad == {"x 1", "7"}


def test_strict_edges_parse_the_same_under_any_dialect(spark):
    df = lines(spark, list(VALID) + INVALID)
    strict = sorted(map(tuple, SRC.parse_edges_keyed(df).select("line_no", "src", "dst").collect()))
    lenient = {r["line_no"]: (r["src"], r["dst"]) for r in SRC.read_edge_list_any_dialect(df).collect()}
    assert all(lenient[n] == (s, d) for n, s, d in strict)


def test_write_ranks_round_trips(spark, scratch):
    ranks = spark.createDataFrame([(1, 0.1 + 0.2), (2, 1353.1474331234), (3, 1e-7)], "node long, rank double")
    back = SRC.write_ranks(ranks, f"{scratch}/ranks")
    assert sorted((r["node"], r["rank"]) for r in back.collect()) == sorted(map(tuple, ranks.collect()))
    # Rerunning replaces the folder rather than adding to it.
    assert SRC.write_ranks(ranks, f"{scratch}/ranks").count() == 3
