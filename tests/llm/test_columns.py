"""Corpus operators on tables whose further columns have awkward names, and on vectors of several lengths. All rows are made up."""

import pytest

from courselake.llm import line_runs, minhash, mixing, vectors

AWKWARD = ("_id", "_lines", "_source", "copies", "deleted", "c0", "id", "size", "dotted.name")


@pytest.fixture(scope="module")
def docs(spark):
    text = "\n".join(f"line {i} of a text that is long enough to be compared with others" for i in range(6))
    rows = [(i, text if i < 2 else f"{i} other words", "web", *[f"{name}{i}" for name in AWKWARD]) for i in range(4)]
    names = ", ".join(f"`{name}` string" for name in ("text", "source", *AWKWARD))
    return spark.createDataFrame(rows, f"doc_id long, {names}")


@pytest.mark.parametrize(
    "operator, kept",
    [(line_runs.drop_repeated_lines, [0, 1, 2, 3]), (minhash.drop_near_duplicates, [0, 2, 3]), (mixing.mix_sources, [0, 1, 2, 3])],
)
def test_other_columns_stay_whatever_their_names(docs, operator, kept):
    out = operator(docs)
    assert out.columns[: len(docs.columns)] == docs.columns
    rows = out.collect()
    assert sorted(r.doc_id for r in rows) == kept
    assert all(r[name] == f"{name}{r.doc_id}" for r in rows for name in AWKWARD)


def test_vectors_link_within_their_length(spark):
    rows = [(1, [1.0, 0.0]), (2, [2.0, 0.1]), (3, [1.0, 0.0, 0.0]), (4, [3.0, 0.0, 0.1]), (5, [1.0]), (6, None), (7, [0.0, 0.0]), (8, [float("nan"), 1.0]), (9, [])]
    table = spark.createDataFrame([(i, v, "a") for i, v in rows], "vec_id long, embedding array<float>, label string")
    found = {r.vec_id: (r.n_links, r.component_id) for r in vectors.near_duplicate_vectors(table).collect()}
    assert found == {1: (1, 1), 2: (1, 1), 3: (1, 3), 4: (1, 3), **{i: (0, i) for i in range(5, 10)}}
