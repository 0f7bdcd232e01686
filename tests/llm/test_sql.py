"""Corpus jobs whose result SQL can state, against DuckDB over the same tables."""

import pytest

from conftest import duck, rows_of
from reviewlens.llm import exact, warc


@pytest.mark.parametrize("job,sql", [(exact.exact_duplicate_documents, exact.EXACT_DUPLICATE_DOCUMENTS_SQL),
                                     (warc.archived_pages, warc.ARCHIVED_PAGES_SQL)])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_duckdb(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    tables = duck(data_dir)
    for name in ("documents", "pages"):
        tables.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    found, cursor = job(spark, data_dir), tables.execute(sql)
    names = [column[0] for column in cursor.description]
    assert rows_of(found.select(*names).collect()) == rows_of(cursor.fetchall())
