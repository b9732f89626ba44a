"""Document fingerprints as invertible Bloom lookup tables (IBLTs; Eppstein et al., 2011), using only Spark built-ins.

Each distinct paragraph's 64-bit digest is added to one cell in each of three subtables. A cell stores a count and the
XORs of its digests and their checksums. Subtracting two versions' tables cancels their shared paragraphs, regardless of
document length. A pure cell (one with a single digest) can be decoded, and removing that digest exposes more pure
cells. If this peeling fails, both versions are sketched again with four times as many cells. No shuffle is needed.

A paragraph is a line trimmed of ASCII whitespace. Edge cases: null, empty and blank texts have no paragraphs and
compare as identical. Paragraph order and duplicate paragraphs are ignored. Long texts are not truncated. Rows are
processed independently, including duplicates. Empty input gives empty output, and existing columns with the same names
as the output columns are overwritten.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from songshelf.functions.columns import bind, quoted, record
from songshelf.llm.frames import unused_column_name, with_struct_fields

DEFAULT_NUM_CELLS = 48

_NUM_SUBTABLES = 3
_GROWTH_FACTOR = 4
# Retries stop once the table reaches both this many cells per digest and this total size. At that point, a decoding
# failure is less likely than a hash collision between two paragraphs.
_LAST_CELLS_PER_DIGEST, _LAST_CELLS = 64, 1 << 23
_INLINE_WHITESPACE = " \t\v\f\r"
_LOW_32_BITS_MASK = (1 << 32) - 1


def with_fingerprints(
    docs: DataFrame, *, text: str = "text", cells: int = DEFAULT_NUM_CELLS
) -> DataFrame:
    """Add ``fingerprint``, the text's serialized IBLT. It can recover about ``0.6 * cells`` differing paragraphs."""
    return docs.withColumn("fingerprint", encode(version(quoted(text), cells)["table"]))


def compare_fingerprints(pairs: DataFrame, old: str, new: str) -> DataFrame:
    """Compare two columns of stored, equally sized fingerprints without the original texts.

    Adds the ``removed`` and ``added`` digests, a ``complete`` flag, and ``likeness`` (null if decoding is incomplete).
    """
    diff_col = unused_column_name(pairs, "peeled")
    old_table = decode(quoted(old))
    diff_df = pairs.withColumn(
        diff_col, _peel_difference(old_table, decode(quoted(new)))
    )
    return with_struct_fields(
        diff_df, _with_similarity(F.col(diff_col), old_table)
    ).drop(diff_col)


def compare_texts(
    pairs: DataFrame, old: str, new: str, *, cells: int = DEFAULT_NUM_CELLS
) -> DataFrame:
    """Compare two text columns, starting at size ``cells`` and retrying with larger tables until decoding succeeds.

    Adds the same columns as ``compare_fingerprints``. Use ``paragraph_digest`` to match digests back to paragraphs.
    """
    old_col, new_col, diff_col = (
        unused_column_name(pairs, stem) for stem in ("before", "after", "difference")
    )
    versions_df = pairs.withColumns(
        {old_col: version(quoted(old), cells), new_col: version(quoted(new), cells)}
    )
    return with_struct_fields(
        with_difference(versions_df, old_col, new_col, diff_col), F.col(diff_col)
    ).drop(old_col, new_col, diff_col)


def paragraph_digest(paragraph: Column) -> Column:
    """Return the 64-bit hash of a trimmed paragraph."""
    return F.xxhash64(F.btrim(paragraph, F.lit(_INLINE_WHITESPACE)))


def version(text: Column, cells: int = DEFAULT_NUM_CELLS) -> Column:
    """Return a struct of a text's distinct paragraph ``digests`` and their IBLT (``table``)."""
    if cells < _NUM_SUBTABLES or cells % _NUM_SUBTABLES:
        raise ValueError(
            f"The number of cells must be a positive multiple of {_NUM_SUBTABLES}, not {cells}"
        )
    line_digests = F.transform(
        F.split(F.coalesce(text, F.lit("")), "\n"), paragraph_digest
    )
    distinct_digests = F.array_remove(
        F.array_distinct(line_digests), paragraph_digest(F.lit(""))
    )
    return bind(
        distinct_digests,
        lambda digests: record(
            digests=digests, table=_build_sketch(digests, F.lit(cells))
        ),
    )


def with_difference(versions_df: DataFrame, old: str, new: str, name: str) -> DataFrame:
    """Diff two columns of ``version`` structs into the struct column ``name``, with the fields of ``compare_texts``.

    ``likeness`` is the Dice similarity of the two versions' paragraph sets.
    """
    sides = F.col(old), F.col(new)

    def retry(acc: Column, _: Column) -> Column:
        larger_tables = (
            _build_sketch(side["digests"], acc["cells"] * _GROWTH_FACTOR)
            for side in sides
        )
        return F.when(acc["complete"], acc).otherwise(_peel_difference(*larger_tables))

    num_digests = sum(F.size(side["digests"]).cast("long") for side in sides)
    cell_limit = F.greatest(F.lit(_LAST_CELLS), _LAST_CELLS_PER_DIGEST * num_digests)
    max_retries = F.ceil(
        F.log(float(_GROWTH_FACTOR), cell_limit / F.size(sides[0]["table"]))
    ).cast("int")
    # Keep these steps separate: a single expression would nest lambdas too deeply for Spark's analyzer to resolve.
    return (
        versions_df.withColumn(
            name, _peel_difference(*(side["table"] for side in sides))
        )
        .withColumn(
            name, F.aggregate(F.array_repeat(F.lit(0), max_retries), F.col(name), retry)
        )
        .withColumn(name, _with_similarity(F.col(name), sides[0]["table"]))
    )


def encode(table: Column) -> Column:
    """Serialize a table as comma-separated cells, each either empty or three colon-separated hex values."""

    def encode_cell(cell: Column) -> Column:
        hex_fields = (F.hex(cell[name]) for name in ("count", "digests", "checks"))
        return F.when(cell["count"] == 0, "").otherwise(F.concat_ws(":", *hex_fields))

    return F.array_join(F.transform(table, encode_cell), ",")


def decode(fingerprint: Column) -> Column:
    """Deserialize a table produced by ``encode``."""

    def parse_hex(digits: Column) -> Column:
        return F.coalesce(F.conv(digits, 16, -10).cast("long"), F.lit(0))

    def decode_cell(cell: Column) -> Column:
        return bind(
            F.split(cell, ":"),
            lambda parts: _cell(
                *(parse_hex(F.get(parts, index)) for index in range(3))
            ),
        )

    return F.transform(F.split(fingerprint, ","), decode_cell)


def _cell(count: Column, digests: Column, checksums: Column) -> Column:
    return record(count=count, digests=digests, checks=checksums)


def _checksum(digest: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(digest), 32)


def _empty_digests() -> Column:
    return F.array().cast("array<long>")


def _build_sketch(digests: Column, cells: Column) -> Column:
    zero = F.lit(0).cast("long")
    return bind(
        F.array_repeat(_cell(zero, zero, zero), cells),
        lambda empty: _update_sketch(empty, digests, F.lit(0)),
    )


def _update_sketch(table: Column, digests: Column, num_deletes: Column) -> Column:
    """Delete the first ``num_deletes`` digests from the table and insert the rest. Arguments must be cheap to evaluate.

    Sorting packed (cell index, digest position) keys groups each cell's digests after a sentinel with position 0.
    This avoids scanning all digests for every cell, which would be quadratic for long texts.
    """

    def build_sort_keys(digest: Column, index: Column) -> Column:
        hashes = (
            F.shiftrightunsigned(digest, 21 * subtable).bitwiseAND(_LOW_32_BITS_MASK)
            for subtable in range(_NUM_SUBTABLES)
        )
        cell_indices = (
            (value * _NUM_SUBTABLES + subtable) % F.size(table)
            for subtable, value in enumerate(hashes)
        )
        return F.array(
            *(F.shiftleft(cell_index, 32) + (index + 1) for cell_index in cell_indices)
        )

    def apply_entries(entries: Column) -> Column:
        def get_position(index: Column) -> Column:
            return entries[index].bitwiseAND(_LOW_32_BITS_MASK)

        def apply_digest(cell: Column, index: Column) -> Column:
            digest = digests[get_position(index) - 1]
            return _cell(
                cell["count"]
                + F.when(get_position(index) <= num_deletes, -1).otherwise(1),
                cell["digests"].bitwiseXOR(digest),
                cell["checks"].bitwiseXOR(_checksum(digest)),
            )

        def update_table(bounds: Column) -> Column:
            def update_cell(cell: Column, cell_index: Column) -> Column:
                first = bounds[cell_index] + 1
                last = bounds[cell_index + 1] - 1
                return F.when(first > last, cell).otherwise(
                    F.aggregate(F.sequence(first, last), cell, apply_digest)
                )

            return F.transform(table, update_cell)

        return bind(
            F.filter(
                F.sequence(F.lit(0), F.size(entries) - 1),
                lambda index: get_position(index) == 0,
            ),
            update_table,
        )

    sentinels = F.sequence(
        F.lit(0).cast("long"),
        F.shiftleft(F.size(table).cast("long"), 32),
        F.lit(1 << 32),
    )
    return bind(
        F.sort_array(
            F.concat(sentinels, F.flatten(F.transform(digests, build_sort_keys)))
        ),
        apply_entries,
    )


def _subtract_cells(old: Column, new: Column) -> Column:
    digests, checksums = (
        old[name].bitwiseXOR(new[name]) for name in ("digests", "checks")
    )
    return _cell(old["count"] - new["count"], digests, checksums)


def _pure_cell_digests(table: Column, count: int) -> Column:
    pure_cells = F.filter(
        table,
        lambda cell: (cell["count"] == count)
        & (_checksum(cell["digests"]) == cell["checks"]),
    )
    return F.array_distinct(pure_cells["digests"])


def _peel_difference(old: Column, new: Column) -> Column:
    """Decode the difference of two tables by peeling pure cells until none remain.

    Each round permanently empties a cell, so the number of cells bounds the number of rounds. Rounds run in batches
    that double in size, so the common case of finishing early skips the remaining rounds in a few steps.
    """

    def build_state(table: Column, removed: Column, added: Column) -> Column:
        def with_pure_digests(bound_table: Column) -> Column:
            newly_removed = _pure_cell_digests(bound_table, 1)
            newly_added = _pure_cell_digests(bound_table, -1)
            return record(
                table=bound_table,
                gone=newly_removed,
                come=newly_added,
                removed=removed,
                added=added,
            )

        return bind(table, with_pure_digests)

    def is_done(state: Column) -> Column:
        return F.size(state["gone"]) + F.size(state["come"]) == 0

    def peel_round(state: Column, _: Column) -> Column:
        newly_removed = state["gone"]
        newly_added = state["come"]
        table = bind(
            F.concat(newly_removed, newly_added),
            lambda digests: _update_sketch(
                state["table"], digests, F.size(newly_removed)
            ),
        )
        next_state = build_state(
            table,
            F.concat(state["removed"], newly_removed),
            F.concat(state["added"], newly_added),
        )
        return F.when(is_done(state), state).otherwise(next_state)

    def peel_batch(state: Column, exponent: Column) -> Column:
        rounds = F.array_repeat(F.lit(0), F.pow(2, exponent).cast("int"))
        return F.when(is_done(state), state).otherwise(
            F.aggregate(rounds, state, peel_round)
        )

    def finalize(state: Column) -> Column:
        is_empty = F.forall(
            state["table"], lambda cell: (cell["count"] == 0) & (cell["digests"] == 0)
        )
        complete = F.coalesce(is_empty, F.lit(False))
        return record(
            removed=state["removed"],
            added=state["added"],
            complete=complete,
            cells=F.size(state["table"]),
        )

    initial_state = build_state(
        F.zip_with(old, new, _subtract_cells), _empty_digests(), _empty_digests()
    )
    exponents = F.sequence(F.lit(1), F.coalesce(F.ceil(F.log2(F.size(old))), F.lit(1)))
    return F.aggregate(exponents, initial_state, peel_batch, finalize)


def _with_similarity(diff: Column, old_table: Column) -> Column:
    """Add the Dice similarity as the ``likeness`` field. ``old_table`` counts each paragraph once per subtable."""
    total_count = F.aggregate(
        old_table["count"], F.lit(0).cast("long"), lambda acc, count: acc + count
    )
    diff_size = F.size(diff["removed"]) + F.size(diff["added"])
    similarity = bind(
        2 * (total_count / _NUM_SUBTABLES - F.size(diff["removed"])),
        lambda shared: shared / (shared + diff_size),
    )
    return diff.withField(
        "likeness",
        F.when(diff["complete"], F.when(diff_size == 0, 1.0).otherwise(similarity)),
    )
