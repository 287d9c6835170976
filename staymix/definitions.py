"""DuckDB reference SQL for each query, used by the tests to validate the Spark jobs.

A query's definition is the `<query name>.sql` file next to its module. Definitions favour readability over speed.
They may use the shared CTEs in `terms.sql` and two template placeholders: `$counters` and `$most_popular`.
"""

import inspect
from collections.abc import Callable
from pathlib import Path
from string import Template

COUNTERS_SQL = """
    count(*) FILTER (stay_class = 'Erroneous data') AS cnt_erroneous_data,
    count(*) FILTER (stay_class = 'Short stay') AS cnt_short_stay,
    count(*) FILTER (stay_class = 'Standard stay') AS cnt_standard_stay,
    count(*) FILTER (stay_class = 'Standard extended stay') AS cnt_standard_extended_stay,
    count(*) FILTER (stay_class = 'Long stay') AS cnt_long_stay,
    count(*) FILTER (srch_children_cnt <> 0) AS cnt_with_children
"""

MOST_POPULAR_SQL = """
    CASE greatest(cnt_short_stay, cnt_standard_stay, cnt_standard_extended_stay, cnt_long_stay, cnt_erroneous_data)
        WHEN cnt_short_stay THEN 'Short stay'
        WHEN cnt_standard_stay THEN 'Standard stay'
        WHEN cnt_standard_extended_stay THEN 'Standard extended stay'
        WHEN cnt_long_stay THEN 'Long stay'
        ELSE 'Erroneous data'
    END
"""


def build_sql_statement(select_sql: str) -> str:
    """Build a complete statement from a `SELECT` by prepending the shared CTEs and substituting placeholders."""
    shared_ctes = Path(__file__).with_name("terms.sql").read_text(encoding="utf-8")
    template = Template(f"WITH\n{shared_ctes}\nSELECT * FROM (\n{select_sql}\n)")
    return template.safe_substitute(
        counters=COUNTERS_SQL, most_popular=MOST_POPULAR_SQL
    )


def get_sql_definition(query: Callable) -> str | None:
    """Return a query's reference SQL, or None if it has no SQL equivalent."""
    sql_path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return (
        build_sql_statement(sql_path.read_text(encoding="utf-8"))
        if sql_path.exists()
        else None
    )
