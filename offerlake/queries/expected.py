"""Reference DuckDB SQL that computes the expected query results from the input tables.

`sql/<query>.sql` holds one statement. It can reference any other file in `sql` or `sql/shared` as a table
of the same name; these dependencies are prepended as common table expressions (CTEs). The files in
`sql/rules` are expression macros with a `$1` placeholder, and are called like functions.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def load_expected_sql() -> dict[str, str]:
    """Return a self-contained statement for each query that has reference SQL, keyed by query name."""
    queries = _read(_SQL_DIR)
    rules = _read(_SQL_DIR / "rules")
    tables = queries | _read(_SQL_DIR / "shared")

    def resolve_dependencies(name: str) -> list[str]:
        direct_deps = [
            table
            for table in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", tables[name])
            if table in tables
        ]
        return list(
            dict.fromkeys(
                dep
                for table in direct_deps
                for dep in (*resolve_dependencies(table), table)
            )
        )

    def expand_rule(match: re.Match) -> str:
        return "(" + rules[match[1]].replace("$1", match[2]) + ")"

    def build_statement(name: str) -> str:
        ctes = ",\n".join(
            f"{table} AS (\n{tables[table]}\n)"
            for table in (*resolve_dependencies(name), name)
        )
        return re.sub(
            rf"\b({'|'.join(rules)})\(([\w.]+)\)",
            expand_rule,
            f"WITH {ctes}\nSELECT * FROM {name}",
        )

    return {name: build_statement(name) for name in queries}


def _read(directory: Path) -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8").strip()
        for path in sorted(directory.glob("*.sql"))
    }
