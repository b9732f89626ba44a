"""Helpers for unioning DataFrames and adding derived or looked-up columns to a sheet."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from songshelf.functions.columns import quoted
from songshelf.operators.skew import lookup_join


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def coalesce_columns(sheet: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add or overwrite columns. An existing column keeps its type, and its old value where the new one is null."""
    types = dict(sheet.dtypes)
    merged = {
        name: F.coalesce(value.cast(types[name]), quoted(name))
        for name, value in columns.items()
        if name in types
    }
    return sheet.withColumns({**columns, **merged})


def enrich(
    sheet: DataFrame, lookup: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join the sheet to ``lookup``, which has few rows per key, and append the lookup's columns.

    Non-key columns present on both sides get the suffix ``_1`` on the sheet's side and ``_2`` on the lookup's.
    """
    collisions = {name.lower() for name in sheet.columns} & {
        name.lower() for name in lookup.columns
    } - {key.lower()}

    def add_suffix(df: DataFrame, suffix: str) -> DataFrame:
        return df.toDF(
            *(
                name + suffix if name.lower() in collisions else name
                for name in df.columns
            )
        )

    left = add_suffix(sheet, "_1")
    right = add_suffix(lookup, "_2")
    output_cols = [*left.columns, *(name for name in right.columns if name != key)]
    return lookup_join(left, right, key, how).select(*map(quoted, output_cols))


def update(target: DataFrame, updates: DataFrame, key: str = "id") -> DataFrame:
    """Overwrite matching rows of ``target`` with the columns of ``updates``. The key must be unique on both sides."""
    update_cols = [name for name in updates.columns if name != key]
    joined = target.join(
        updates.select(key, F.struct(*update_cols).alias("_new")), key, "left"
    )
    values = {
        name: F.when(F.col("_new").isNull(), F.col(name)).otherwise(F.col("_new")[name])
        for name in update_cols
    }
    return joined.withColumns(values).select(*target.columns)
