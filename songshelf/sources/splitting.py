"""Read large multiline CSV files in parallel splits.

Spark reads each multiline CSV file in a single task, because a task starting mid-file cannot tell whether it is inside
a quoted field. This module reads the file as plain text, which is splittable. The quotes on each line determine whether
it opens or closes a quoted field, and a prefix sum over these transitions, first within each split and then across
splits, identifies the record boundaries. Spark's CSV parser then parses each reassembled record.
"""

import re
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from songshelf.functions.lists import collect_in_order
from songshelf.operators.skew import lookup_join
from songshelf.sources import files
from songshelf.sources.numbering import FILE, PLACE, SPLIT_START, with_split_metadata
from songshelf.sources.scratch import materialize

# Match a line that ends in an unclosed quoted field. Only a leading quote opens a field, so 7" is plain text.
_QUOTED = '"(?:[^"]++|"")*+'
_ENDS_OPEN = rf'\A(?:(?:{_QUOTED}"|(?!"))[^,]*+,)*+{_QUOTED}\z'
# Whether a range of lines ends inside a quoted field, for each start state: outside or inside quotes.
_CASES = ("from_outside", "from_inside")
_HEAD_BYTES = 1 << 20
_COMPRESSED = r"(?i)\.(bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)\z"
_LISTED = ["path", "modificationTime", "length", "content"]


def read_in_splits(
    scan: DataFrame, path: str, above: int, options: dict[str, str]
) -> DataFrame | None:
    """Return a CSV ``scan``'s records, ready for ``number_by_split_position``, or None if no file needs splitting.

    Files larger than ``above`` bytes are split, and the rest are read by the original scan. As in Spark's reader, the
    line ending is detected from each file's first line, empty lines are skipped, and a header mismatch is an error.
    Compressed files and files in partitioned tables are not split.
    """
    spark = scan.sparkSession
    is_large = (F.col("_metadata.file_size") > above) & ~F.col(
        "_metadata.file_name"
    ).rlike(_COMPRESSED)
    line_dfs = [
        _read_lines(spark, path, line_end, F.col("_metadata.file_path").isin(uris))
        for line_end, uris in _find_large_files(spark, path, above, is_large).items()
    ]
    if not line_dfs:
        return None
    unsplit_df = with_split_metadata(scan.filter(~is_large)).withColumn(
        PLACE, F.monotonically_increasing_id()
    )
    return materialize(
        unsplit_df.union(
            _parse_cells(
                _records(reduce(DataFrame.union, line_dfs)), scan.columns, options
            )
        )
    )


def _find_large_files(
    spark: SparkSession, path: str, above: int, is_large: Column
) -> dict[str, list[str]]:
    """Return the URIs of the files to split, grouped by line ending."""
    uris_by_line_end = defaultdict(list)
    if 0 < files.file_size(spark, path) <= above:
        return uris_by_line_end
    files_df = spark.read.format("binaryFile").load(str(path))
    if files_df.columns == _LISTED:
        for file_path, uri in (
            files_df.filter(is_large).select("path", "_metadata.file_path").collect()
        ):
            line_end = re.search(
                rb"\r\n|\r|\n|\Z", files.read_bytes(spark, file_path, _HEAD_BYTES)
            )[0]
            uris_by_line_end[line_end.decode()].append(uri)
    return uris_by_line_end


def _records(lines: DataFrame) -> DataFrame:
    """Reassemble each record into one ``line``, with its ``FILE`` and its position ``PLACE`` (0 for the header)."""
    lines = materialize(_with_split_quote_states(lines))
    joined_df = lookup_join(
        lines, materialize(_resolve_split_start_states(lines)), [FILE, "split"]
    )

    def select_by_start_state(prefix: str) -> Column:
        return F.when(F.col("starts_inside"), F.col(f"{prefix}from_inside")).otherwise(
            F.col(f"{prefix}from_outside")
        )

    ends_in_quotes = select_by_start_state("")
    record_index = (
        F.col("ended_before")
        + select_by_start_state("ended_")
        - (~ends_in_quotes).cast("bigint")
    ).alias(PLACE)
    fragments_df = joined_df.select(
        FILE,
        record_index,
        "split",
        "place",
        "line",
        (ends_in_quotes | select_by_start_state("was_")).alias("broken"),
    )
    merged_line = F.array_join(
        collect_in_order(F.col("line"), F.struct("split", "place")), "\n"
    ).alias("line")
    single_line_df = fragments_df.filter(
        ~F.col("broken") & (F.col("line") != "")
    ).select(FILE, PLACE, "line")
    return single_line_df.union(
        fragments_df.filter("broken").groupBy(FILE, PLACE).agg(merged_line)
    )


def _parse_cells(
    records_df: DataFrame, header: Sequence[str], options: dict[str, str]
) -> DataFrame:
    """Parse records into columns, validating and dropping each file's header row.

    One extra field is parsed to detect headers with too many columns.
    """
    *col_names, extra_col = (f"c{index}" for index in range(len(header) + 1))
    fields = F.from_csv(
        "line", ", ".join(f"{name} string" for name in (*col_names, extra_col)), options
    )
    # Spark names an empty header _c<index> and appends the column index to duplicate headers.
    header_matches = (
        F.lower(F.coalesce(name, F.lit("_c"))).isin(
            F.lower(F.lit(expected)), F.lower(F.lit(expected.removesuffix(str(index))))
        )
        for index, (name, expected) in enumerate(zip(col_names, header))
    )
    is_valid_header = F.array_min(F.array(F.isnull(extra_col), *header_matches))
    error = F.raise_error(
        F.concat(F.col(FILE), F.lit(f" does not have the header {list(header)}."))
    )
    is_data_row = (
        F.when(F.col(PLACE) > 0, True).when(is_valid_header, False).otherwise(error)
    )
    parsed_df = records_df.select(FILE, PLACE, F.inline(F.array(fields))).filter(
        is_data_row
    )
    return parsed_df.select(*col_names, FILE, F.lit(0).alias(SPLIT_START), PLACE)


def _read_lines(
    spark: SparkSession, path: str, line_end: str, chosen: Column | str = "true"
) -> DataFrame:
    """Read the files matching the ``chosen`` predicate as text.

    Each ``line`` includes its ``FILE``, ``split`` and ``place``, and its final quote state for both start states.
    """
    line = F.col("value")
    if line_end == "\r\n":
        line = F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(
            line
        )
    text_df = spark.read.text(str(path), lineSep=line_end[-1:] or "\n").filter(chosen)
    scan = text_df.select(
        F.col("_metadata.file_path").alias(FILE),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"),
        line.alias("line"),
    )
    has_quote = F.col("line").contains('"')
    from_inside = ~has_quote | F.concat(F.lit('"'), "line").rlike(_ENDS_OPEN)
    return scan.withColumns(
        {
            "from_outside": has_quote & F.col("line").rlike(_ENDS_OPEN),
            "from_inside": from_inside,
        }
    )


def _with_split_quote_states(lines: DataFrame) -> DataFrame:
    """Add the quote state before and after each line, and a running count of completed records.

    Each is computed for both possible start states of the split.
    """
    split_window = Window.partitionBy(FILE, "split").orderBy("place")
    running_window = split_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    previous_states = {
        f"was_{case}": F.lag(case, 1, case == "from_inside").over(split_window)
        for case in _CASES
    }
    record_counts = {
        f"ended_{case}": F.count_if(~F.col(case) & (F.col("line") != "")).over(
            running_window
        )
        for case in _CASES
    }
    return lines.withColumns(_compose_quote_states(running_window)).withColumns(
        previous_states | record_counts
    )


def _resolve_split_start_states(lines: DataFrame) -> DataFrame:
    """Compute each split's initial quote state (``starts_inside``) and preceding record count (``ended_before``).

    The per-file window is cheap because a file has few splits.
    """
    last_values = (
        F.max_by(prefix + case, "place").alias(prefix + case)
        for case in _CASES
        for prefix in ("", "ended_")
    )
    preceding_window = (
        Window.partitionBy(FILE)
        .orderBy("split")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    splits_df = (
        lines.groupBy(FILE, "split")
        .agg(*last_values)
        .withColumn(
            "starts_inside", _compose_quote_states(preceding_window)["from_outside"]
        )
    )
    record_count = F.when(F.col("starts_inside"), F.col("ended_from_inside")).otherwise(
        F.col("ended_from_outside")
    )
    return splits_df.select(
        FILE,
        "split",
        "starts_inside",
        F.zeroifnull(F.sum(record_count).over(preceding_window)).alias("ended_before"),
    )


def _compose_quote_states(window: WindowSpec) -> dict[str, Column]:
    """Compose per-row quote state transitions over a window, returning the end state for both start states.

    Nearly every row preserves or toggles the state, so the parity of the toggles determines the result. A row with a
    stray quote resets the state to the same value from either start, so only toggles after the last reset count.
    """
    from_outside, from_inside = map(F.col, _CASES)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    parity, running_parity = (
        F.count_if(from_outside & ~from_inside).over(w) % 2 == 1
        for w in (window, running_window)
    )
    last_reset = F.last(
        F.when(from_outside == from_inside, from_outside != running_parity),
        ignorenulls=True,
    ).over(window)
    return {
        case: F.coalesce(last_reset, F.lit(case == "from_inside")) != parity
        for case in _CASES
    }
