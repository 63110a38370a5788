"""Columns of the input whose names an operator uses itself come back as they were."""

import pytest

from spendwatch.llm import lines, mixing, repeats, simhash


@pytest.mark.parametrize("operator", [lines.drop_common_lines, mixing.interleave, repeats.without_repeats, simhash.keep_one_of_each])
def test_clashing_columns_are_kept(spark, operator):
    names = ["_all", "_gone", "_line_doc", "_mix_size", "_mix_source", "_sim_doc", "_rep_doc"]
    rows = [(i, f"text {i} that only this document has, number {i * 7919}", "web", *range(i, i + len(names))) for i in range(12)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "source", *names])
    out = operator(docs)
    assert set(docs.columns) <= set(out.columns)
    assert {tuple(r) for r in out.select("doc_id", *names).collect()} == {(r[0], *r[3:]) for r in rows}
