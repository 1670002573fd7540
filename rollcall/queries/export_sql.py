"""DuckDB SQL fragments for parsing the archived export files."""

from pyspark.sql.types import DataType, StructType

from rollcall import schemas
from rollcall.queries.shared_sql import SPACE, whole

_DATE_PATTERN = rf"([0-9]{{1,2}})\.[{SPACE}]+([0-9]{{1,2}})\.[{SPACE}]+([0-9]{{4}})"
_TIMESTAMP_PATTERN = rf"{_DATE_PATTERN}[{SPACE}]+([0-9]{{1,2}}):([0-9]{{1,2}})"

LATEST_FILE_ORDER = "saved_at DESC, file_name DESC"


def json_scalar(json_expr: str) -> str:
    """Build SQL that extracts a JSON scalar as text, or null for an object or array."""
    return f"CASE WHEN json_type({json_expr}) NOT IN ('OBJECT', 'ARRAY') THEN ({json_expr}) ->> '$' END"


def items(json_expr: str, element_expr: str) -> str:
    """Build SQL that evaluates ``element_expr`` for each element ``it`` of a JSON array.

    Non-array values yield an empty list.
    """
    array_expr = (
        f"if(json_type({json_expr}) = 'ARRAY', json_extract({json_expr}, '$[*]'), [])"
    )
    return f"list_transform({array_expr}, lambda it: {element_expr})"


def has_fields(json_expr: str) -> str:
    """Build a SQL predicate that checks whether a JSON value is a non-empty object."""
    return f"coalesce(len(json_keys({json_expr})) > 0, false)"


def _parse_timestamp(expr: str, pattern: str, fmt: str) -> str:
    normalized = f"regexp_replace({expr}, '[{SPACE}]+', ' ', 'g')"
    return f"if(regexp_full_match({expr}, '{pattern}'), try_strptime({normalized}, '{fmt}'), NULL)"


def _cast_text(expr: str, data_type: DataType) -> str:
    if data_type == schemas.TIME:
        return _parse_timestamp(expr, _TIMESTAMP_PATTERN, "%d. %m. %Y %H:%M")
    if data_type == schemas.DATE:
        return f"({_parse_timestamp(expr, _DATE_PATTERN, '%d. %m. %Y')})::DATE"
    return expr if data_type == schemas.TEXT else whole(expr, data_type.simpleString())


def columns(json_expr: str, fields: dict[str, str], schema: StructType) -> str:
    """Build a select list or struct body that extracts and casts a JSON object's ``fields``."""
    exprs = {
        name: json_scalar(f"json_extract({json_expr}, '{field}')")
        for name, field in fields.items()
    }
    return ", ".join(
        f"{name}: {_cast_text(expr, schema[name].dataType)}"
        for name, expr in exprs.items()
    )


def json_array_to_structs(
    json_expr: str, fields: dict[str, str], schema: StructType
) -> str:
    """Build SQL that converts a JSON array to structs, with null for non-object elements."""
    struct_expr = f"{{{columns('it', fields, schema)}}}"
    return items(
        json_expr, f"CASE WHEN json_type(it) = 'OBJECT' THEN {struct_expr} END"
    )


def json_entries(kind: str) -> str:
    """Build a subquery that unnests export files into ``entry_key`` and ``record`` rows.

    Only files that consist of one complete JSON object produce rows.
    """
    return f"""(
        SELECT file_name, saved_at, generate_subscripts(json_keys(body), 1) AS entry_pos,
               unnest(json_keys(body)) AS entry_key, unnest(json_extract(body, '$.*')) AS record
        FROM (SELECT * REPLACE (try_cast(body AS JSON) AS body) FROM export_files)
        WHERE kind = '{kind}'
    )"""


VOTING_ENTRIES = f"""(
    SELECT {whole("entry_key", "BIGINT")} AS voting_id, * FROM {json_entries("voting")}
    WHERE voting_id IS NOT NULL AND json_type(record) = 'OBJECT'
    QUALIFY entry_pos = max(entry_pos) OVER (PARTITION BY voting_id, file_name)
)"""
