"""Edge-list line classes, parsing and quarantine on hand-made dirty lines."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

from knitgraph.sources import edge_text

# Made-up edge-list lines covering every class and reason.
LINES = [
    (1, "# a comment"),
    (2, "   % indented comment"),
    (3, "\t#42 hash then digits"),
    (4, ""),
    (5, " \t "),
    (6, "\r"),
    (7, "2 1"),
    (8, "1\t2\t9 1770000000"),
    (9, "3 3"),
    (10, "  -1 \t 0\r"),
    (11, "7"),
    (12, "a b"),
    (13, "1.0 2"),
    (14, "1,2"),
    (15, "-"),
    (16, "１ 2"),
    (17, "1 99999999999999999999"),
    (18, "0007 8"),
    (19, "5 x # not a comment"),
    (20, "1 4294967296"),
    (21, "9223372036854775807 -9223372036854775808"),
]


@pytest.fixture(scope="module")
def lines(spark):
    rows = [(i, "f.txt", i, text) for i, text in LINES]
    return spark.createDataFrame(rows, "line_id bigint, file string, line_no bigint, line string")


def test_classes(lines):
    got = {r.line_id: r.kind for r in edge_text.classify_lines(lines).collect()}
    assert [got[i] for i in (1, 2, 3)] == ["comment"] * 3
    assert [got[i] for i in (4, 5, 6)] == ["blank"] * 3
    assert [got[i] for i in (7, 8, 9, 10, 18, 20, 21)] == ["edge"] * 7
    assert [got[i] for i in (11, 12, 13, 14, 15, 16, 17, 19)] == ["malformed"] * 8


def test_raw_edges_keep_loops_and_direction(lines):
    got = {r.line_id: (r.src, r.dst) for r in edge_text.read_edge_list(lines).collect()}
    assert got[7] == (2, 1)
    assert got[8] == (1, 2)
    assert got[9] == (3, 3)
    assert got[10] == (-1, 0)
    assert got[18] == (7, 8)
    assert got[20] == (1, 4294967296)
    assert got[21] == (9223372036854775807, -9223372036854775808)
    assert len(got) == 7


def test_quarantine_reasons(lines):
    got = {r.line_id: r.reason for r in edge_text.malformed_lines(lines).collect()}
    assert got == {11: "one_token", 12: "not_integer", 13: "not_integer", 14: "one_token",
                   15: "one_token", 16: "not_integer", 17: "out_of_range", 19: "not_integer"}


def test_comment_lines_dropped_text_unchanged(lines):
    got = {r.line_id: r.line for r in edge_text.drop_comment_lines(lines).collect()}
    assert set(got) == {i for i, _ in LINES} - {1, 2, 3}
    assert got[10] == "  -1 \t 0\r"


def test_line_counts(lines):
    row = edge_text.line_class_counts(lines).first()
    assert (row.lines, row.blank_lines, row.comment_lines, row.malformed_lines,
            row.edge_lines, row.loops) == (21, 3, 3, 8, 7, 1)


def test_fail_mode_stops_on_malformed(lines):
    with pytest.raises(PySparkException):
        edge_text.read_edge_list(lines, on_malformed="fail").collect()


def test_fail_mode_passes_clean_input(spark):
    clean = spark.createDataFrame([(1, "f", 1, "# c"), (2, "f", 2, "1 2"), (3, "f", 3, "")],
                                  "line_id bigint, file string, line_no bigint, line string")
    assert edge_text.read_edge_list(clean, on_malformed="fail").count() == 1
