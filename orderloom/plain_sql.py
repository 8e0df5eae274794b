"""Independent reference implementations of the queries, in plain DuckDB SQL over the raw tables.

Each package keeps its statements in a ``sql`` folder. A statement may reference another as a table, and may
call the macros in ``functions/sql`` on columns; ``$1``, ``$2`` and so on are placeholders for their arguments.
"""

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent
_EXPRESSIONS = _PACKAGE / "functions" / "sql"


def load_statements(*extra_folders: Path) -> dict[str, str]:
    """Load all statements from the library and ``extra_folders`` as self-contained, runnable SQL, keyed by name."""
    macros = {
        path.stem: path.read_text("utf-8").strip()
        for path in _EXPRESSIONS.glob("*.sql")
    }
    folders = [
        folder
        for folder in (*_PACKAGE.glob("*/sql"), *extra_folders)
        if folder != _EXPRESSIONS
    ]
    bodies = {
        path.stem: path.read_text("utf-8")
        for folder in folders
        for path in folder.glob("*.sql")
    }

    def resolve_dependencies(name: str) -> list[str]:
        inputs = [
            table
            for table in re.findall(r"(?:FROM|JOIN) (\w+)", bodies[name])
            if table in bodies
        ]
        return [
            *(
                dependency
                for table in inputs
                for dependency in resolve_dependencies(table)
            ),
            name,
        ]

    def expand_macro(call: re.Match) -> str:
        arguments = call[2].split(",")
        return re.sub(
            r"\$(\d)",
            lambda placeholder: arguments[int(placeholder[1]) - 1].strip(),
            macros[call[1]],
        )

    def build_statement(name: str) -> str:
        ctes = ",\n".join(
            f"{cte_name} AS (\n{bodies[cte_name]})"
            for cte_name in dict.fromkeys(resolve_dependencies(name))
        )
        return re.sub(
            rf"\b({'|'.join(macros)})\(([^()]*)\)",
            expand_macro,
            f"WITH {ctes}\nSELECT * FROM {name}",
        )

    return {name: build_statement(name) for name in sorted(bodies)}
