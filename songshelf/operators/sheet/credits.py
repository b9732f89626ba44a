"""People and their roles, from author statements such as ``Ada Fenn (composer & lyricist)|Bo Hale``."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from songshelf.functions.columns import bind, quoted, record
from songshelf.functions.lists import SEPARATOR, join_cell, split_cell
from songshelf.functions.text import empty_to_null, null_to_empty, trim
from songshelf.site import ROLE_FIELDS

NO_ROLE = "no_role"
OTHER_ROLES = "other_roles"
DEFAULT_ROLES = (*ROLE_FIELDS, NO_ROLE)
_RESERVED_COLUMN_NAMES = (
    "",
    "row_id",
    "file_identifier",
    "field_item_author",
    OTHER_ROLES,
    "_credits",
)


def extract_credits(sheet: DataFrame) -> DataFrame:
    """Return one row per sheet row, credited person and role, with their positions in the author statement."""
    pieces = sheet.select(
        "row_id",
        "file_identifier",
        F.posexplode(_pieces()).alias("credit_pos", "piece"),
    )
    piece = F.col("piece")
    role_text = F.col("role_text")
    roles = pieces.withColumn("role_text", _extract_role_text(piece)).select(
        "*", F.posexplode(_split_roles(role_text)).alias("role_pos", "role")
    )
    name = _extract_name(piece, role_text).alias("name")
    return roles.select(
        "row_id", "credit_pos", "role_pos", "file_identifier", "role", name
    )


def pivot_roles(sheet: DataFrame, roles: Sequence[str] = DEFAULT_ROLES) -> DataFrame:
    """Add a column of names for each of ``roles``, and ``other_roles`` with the rest as ``role=names;role=names``.

    Names keep the statement's order and are appended to any existing value in the role's column. Rows are processed
    independently, so there is no shuffle.
    """
    usable = filter_usable_roles(roles, sheet.columns)
    if len(usable) < len(roles):
        rejected = [
            role
            for i, role in enumerate(roles)
            if role not in usable or role in roles[:i]
        ]
        raise ValueError(
            f"The roles {rejected} cannot have columns: their names clash with other columns."
        )
    credits = F.col("_credits")

    def build_role_column(role: str) -> Column:
        existing = quoted(role) if role in sheet.columns else None
        names = F.when(
            F.array_contains(credits["role"], role),
            _join_role_names(credits, F.lit(role), existing),
        )
        return names.otherwise(existing)

    other_roles = F.sort_array(
        F.array_except(credits["role"], F.array(*map(F.lit, roles)))
    )
    other_entries = F.transform(
        other_roles,
        lambda role: F.concat(role, F.lit("="), _join_role_names(credits, role)),
    )
    columns = {role: build_role_column(role) for role in roles}
    columns[OTHER_ROLES] = empty_to_null(F.array_join(other_entries, ";"))
    parsed = sheet.withColumn(
        "_credits", F.flatten(F.transform(_pieces(), _parse_credits))
    )
    return parsed.withColumns(columns).drop("_credits")


def filter_usable_roles(roles: Iterable[str], columns: Sequence[str]) -> list[str]:
    """Return the roles usable as column names alongside ``columns``. Spark column names are case-insensitive."""
    columns_by_lower = {name.lower(): name for name in columns}
    used_names = set(_RESERVED_COLUMN_NAMES)
    usable = []
    for role in roles:
        if (
            role.lower() not in used_names
            and columns_by_lower.get(role.lower(), role) == role
        ):
            used_names.add(role.lower())
            usable.append(role)
    return usable


def discover_roles(sheet: DataFrame) -> list[str]:
    """Return all roles in the sheet, most frequent first, as candidate columns for the cleaned sheet."""
    role_counts = extract_credits(sheet).groupBy("role").count()
    return [row.role for row in role_counts.orderBy(F.desc("count"), "role").collect()]


def _pieces() -> Column:
    return split_cell(null_to_empty("field_item_author"))


def _extract_role_text(piece: Column) -> Column:
    """Extract the text in the first parentheses, or null if there are none. If unclosed, stop before the last character."""
    open_pos = F.instr(piece, "(")
    close_pos = F.instr(piece, ")")
    end_pos = F.when(close_pos > 0, close_pos).otherwise(F.length(piece))
    return F.when(open_pos > 0, F.substr(piece, open_pos + 1, end_pos - open_pos - 1))


def _split_roles(role_text: Column) -> Column:
    return (
        F.when(role_text.isNull(), F.array(F.lit(NO_ROLE)))
        .when(role_text.contains("&"), F.split(role_text, " & "))
        .otherwise(F.split(role_text, " and "))
    )


def _extract_name(piece: Column, role_text: Column) -> Column:
    return F.coalesce(
        trim(F.replace(piece, F.concat(F.lit("("), role_text, F.lit(")")))), piece
    )


def _parse_credits(piece: Column) -> Column:
    def build_credits(role_text: Column) -> Column:
        return F.transform(
            _split_roles(role_text),
            lambda role: record(role=role, name=_extract_name(piece, role_text)),
        )

    return bind(_extract_role_text(piece), build_credits)


def _join_role_names(
    credits: Column, role: Column, existing: Column | None = None
) -> Column:
    """Join a role's names into one cell, after any ``existing`` value. Empty names at the start of a cell are dropped."""
    names = join_cell(F.filter(credits, lambda credit: credit["role"] == role)["name"])
    stripped = F.ltrim(names, F.lit(SEPARATOR))
    if existing is None:
        return stripped
    return F.when(
        existing != "", F.concat(existing, F.lit(SEPARATOR), names)
    ).otherwise(stripped)
