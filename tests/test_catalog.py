from pathlib import Path

from meterlab.queries.catalog import get_all_queries, list_queries_with_sql


def test_every_sql_file_has_a_registered_query():
    assert set(list_queries_with_sql()) <= set(get_all_queries())


def test_docs_list_every_query_with_its_docstring_summary():
    query_docs = (Path(__file__).parent.parent / "docs" / "queries.md").read_text()
    for name, query in get_all_queries().items():
        assert f"| `{name}` | {query.__doc__.splitlines()[0]} |" in query_docs
