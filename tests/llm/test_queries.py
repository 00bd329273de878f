"""The queries over a folder of tables: folds, columns, and that held-out labels teach nothing."""

from __future__ import annotations

import shutil
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ledgerwise.llm import queries


def fold(doc_id: int, folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % folds


def relabelled(tables: str, to: str, table: str, column: str, folds: int, held_out: int) -> str:
    """A copy of the tables with other labels (made up for the test) for all held-out documents."""
    for name in ("documents", "labels"):
        shutil.copyfile(f"{tables}/{name}.parquet", f"{to}/{name}.parquet")
    rows = pq.read_table(f"{tables}/{table}.parquet")
    other = {"lang": lambda x: "xx", "toxic": lambda x: 1, "quality": lambda x: 0}[column]
    values = [other(x) if fold(i, folds) == held_out else x for i, x in zip(rows["doc_id"].to_pylist(), rows[column].to_pylist())]
    assert values != rows[column].to_pylist()
    pq.write_table(rows.set_column(rows.column_names.index(column), column, pa.array(values, rows.schema.field(column).type)),
                   f"{to}/{table}.parquet")
    return to


@pytest.mark.parametrize("query, table, column, folds, held_out, limit", [
    (queries.document_languages, "documents", "lang", 4, 2, None),
    (queries.document_toxicity, "labels", "toxic", 5, 0, 0.5),
    (queries.document_quality, "labels", "quality", 4, 2, 0.7),
])
def test_held_out_labels_teach_nothing(spark, data_root, scratch, query, table, column, folds, held_out, limit):
    tables = f"{data_root}/sf0.001"
    got = query(spark, tables).toPandas().set_index("doc_id").sort_index()
    other = query(spark, relabelled(tables, scratch, table, column, folds, held_out)).toPandas().set_index("doc_id").sort_index()
    answer = "lang_pred" if column == "lang" else "predicted"
    assert got[answer].tolist() == other[answer].tolist() and abs(got["score"] - other["score"]).max() < 1e-6
    assert got["held_out"].tolist() == [fold(i, folds) == held_out for i in got.index]
    assert got["score"].between(0, 1).all() and len(got) == pq.read_metadata(f"{tables}/documents.parquet").num_rows
    if limit:
        assert got["predicted"].tolist() == (got["score"] >= limit).astype(int).tolist()


def test_page_rules_hold_for_subdomains_and_paths(spark, data_root):
    for row in queries.page_url_verdicts(spark, f"{data_root}/sf0.001").collect():
        fits = [r for r in queries.URL_RULES if ("." + row["host"]).endswith("." + r.partition("/")[0])
                and row["path"].startswith("/" + r.partition("/")[2])]
        assert row["rule"] == max(fits, key=len, default=None)
        assert row["verdict"] == queries.URL_RULES.get(row["rule"], row["verdict"])
