"""DuckDB reference SQL that computes each query's expected test result from the raw tables.

Each specification is a ``sql/<name>.sql`` file next to the query's code. It is written for clarity
rather than speed and is independent of the Spark implementation. It can select from other
specifications by name and call the macros below as ``@macro(column)``.
"""

from __future__ import annotations

import re
from graphlib import TopologicalSorter
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("**/sql/*.sql")}

# ``$`` is the placeholder for a macro's argument. DuckDB lacks Unicode compatibility decomposition
# (NFKD), so ``compatible`` explicitly maps the characters that occur in Spanish place names.
_MACROS = {
    "trimmed": r"regexp_replace($, '\A[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+\z', '', 'g')",
    "single_spaced": r"regexp_replace($, '[\t-\r\x85\pZ]+', ' ', 'g')",
    "compatible": "translate($, 'ºª' || chr(160), 'oa ')",
    "folded": "@single_spaced(strip_accents(upper(@trimmed($))))",
    "basic": "@compatible(@folded($))",
    "tight_hyphen": "regexp_replace(@folded($), ' *- *', '-', 'g')",
    "spaced_hyphen": "trim(@single_spaced(regexp_replace(@folded($), '[,-]', ' - ', 'g')))",
    "no_punct": "trim(@single_spaced(regexp_replace(@folded($), '[,-]', '', 'g')))",
    "ascii_lower": (
        "regexp_replace(@compatible(strip_accents(@trimmed(lower($)))), '[^[:ascii:]]', '', 'g')"
    ),
    "sql_name": (
        "regexp_replace(trim(regexp_replace(replace(lower(strip_accents($)), '%', 'pct'), "
        r"'[^a-z0-9]+', '_', 'g'), '_'), '\A([0-9])', 'col_\1')"
    ),
    "plain": (
        r"if(regexp_full_match(@trimmed($), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') "
        "AND isfinite(try_cast(@trimmed($) AS DOUBLE)), try_cast(@trimmed($) AS DOUBLE), NULL)"
    ),
    "bigint": "if(@plain($) % 1 = 0, try_cast(@plain($) AS BIGINT), NULL)",
    "int": "try_cast(@bigint($) AS INTEGER)",
    "comma": "@plain(replace($, ',', '.'))",
    "grouped": "@comma(replace($, '.', ''))",
    "grouped_bigint": "@bigint(replace(replace($, '.', ''), ',', '.'))",
    "site_id": "nullif(@trimmed(string_split($, '_')[1]), '')",
    "street": r"nullif(regexp_replace(trim(split_part(@basic($), ',', 1)), '\AC/ ', 'CALLE '), '')",
    "house": r"try_cast(regexp_extract(@basic($), '\A[^,]*, *([0-9]+)', 1) AS BIGINT)",
    "bucket": "($ % 4093 + 4093) % 4093",
    "exact": "($)::DECIMAL(38, 9)",
}

# Matches a macro call whose argument has at most three levels of nested parentheses.
_MACRO_CALL_PATTERN = re.compile(
    r"@(\w+)\(((?:[^()]|\((?:[^()]|\((?:[^()]|\([^()]*\))*\))*\))*)\)"
)


def names() -> list[str]:
    """Return the sorted names of all specifications."""
    return sorted(_SQL_FILES)


def _load_spec_sql(name: str) -> str:
    sql = re.sub(r"(?m)^--.*\n", "", _SQL_FILES[name].read_text(encoding="utf-8"))
    while _MACRO_CALL_PATTERN.search(sql):
        sql = _MACRO_CALL_PATTERN.sub(
            lambda match: _MACROS[match[1]].replace("$", match[2]), sql
        )
    return sql


def build_statement(name: str) -> str:
    """Build a self-contained ``SELECT`` for a specification, with its dependencies as CTEs."""
    sql_by_name = {}
    dependencies = {}
    pending = [name]
    while pending:
        current = pending.pop()
        if current not in sql_by_name:
            sql_by_name[current] = _load_spec_sql(current)
            sources = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql_by_name[current])
            dependencies[current] = sorted(_SQL_FILES.keys() & sources)
            pending += dependencies[current]
    cte_order = TopologicalSorter(dependencies).static_order()
    ctes = ",\n".join(
        f"{cte} AS MATERIALIZED (\n{sql_by_name[cte]})" for cte in cte_order
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
