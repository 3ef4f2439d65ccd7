"""Reference SQL (DuckDB dialect) stating what several jobs return, used by the tests."""
