"""Grouping and matching text regardless of case, accents and trailing spaces.

Large tables are grouped and joined with binary comparison. The collation is applied only to their distinct values.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lower, rtrim, struct

from cardlens.functions.row_rules import all_present
from cardlens.functions.text import folded
from cardlens.operators.joins import (
    HotKeys,
    hide_partitioning,
    skew_aware_join,
    prefilter_for_join,
)
from cardlens.session import run_concurrently
from cardlens.sources.scratch import materialize


def normalized_text_window(*columns: str) -> WindowSpec:
    """Return a window partitioned by the normalized ``columns``. Intended for tables with few rows per spelling."""
    return Window.partitionBy(*map(folded, columns))


def merge_spellings(
    rows: DataFrame, text: Sequence[str], *aggregates: Column, exact: Sequence[str] = ()
) -> DataFrame:
    """Group by the normalized ``text`` and unmodified ``exact`` columns, keeping each text column's binary minimum.

    This sorts under the collation, so pre-aggregate the input by its exact values.
    """
    normalized_keys = {f"_folded_{name}": folded(name) for name in text}
    canonical_values = [F.min(name).alias(name) for name in text]
    # Without this barrier, the optimizer would drop a preceding distinct() as redundant and sort every input row.
    return (
        hide_partitioning(rows)
        .withColumns(normalized_keys)
        .groupBy(*exact, *normalized_keys)
        .agg(*canonical_values, *aggregates)
        .drop(*normalized_keys)
    )


def distinct_texts(rows: DataFrame, text: str, group_col: str) -> DataFrame:
    """Deduplicate non-null ``text`` values per non-null, low-cardinality ``group_col``, keeping an arbitrary spelling.

    Printable ASCII strings match only if they differ at most in case and trailing spaces, so hash aggregation can
    deduplicate them. Only the remaining values are sorted under the collation, and kept unless an ASCII value matches.
    """
    is_ascii = col(text).rlike(r"\A[ -~]*\z")
    ascii_df = (
        rows.filter(is_ascii)
        .select(group_col, lower(rtrim(text)).alias(text))
        .distinct()
    )
    non_ascii_df = materialize(
        merge_spellings(
            rows.filter(~is_ascii).select(group_col, text).distinct(),
            [text],
            exact=[group_col],
        )
    )
    candidates_df = ascii_df.filter(
        col(group_col).isin(
            [
                row[group_col]
                for row in non_ascii_df.select(group_col).distinct().collect()
            ]
        )
    )
    return ascii_df.unionByName(
        find_unmatched_rows(non_ascii_df, candidates_df, [text, group_col])
    )


def canonicalize_key(
    rows: DataFrame, text: Sequence[str], among: DataFrame | None = None
) -> DataFrame:
    """Replace equivalent spellings with a canonical one, so that downstream steps can use binary comparison.

    ``text`` is a single or composite key. Each column is set to its binary minimum over the rows of
    ``among`` (default: ``rows``) with that key. Keys containing a null are left unchanged.
    """
    source_df = rows if among is None else among
    return _apply_canonical_mapping(
        rows, text, _build_canonical_mapping(source_df, text), HotKeys(source_df)
    )


def canonicalize_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Canonicalize each of ``columns`` independently; see ``canonicalize_key``."""
    mappings = run_concurrently(
        rows.sparkSession,
        [partial(_build_canonical_mapping, rows, [name]) for name in columns],
    )
    hot_keys = HotKeys(rows)
    for name, mapping_df in zip(columns, mappings, strict=True):
        rows = _apply_canonical_mapping(rows, [name], mapping_df, hot_keys)
    return rows


def find_matching_ids(
    rows: DataFrame, members_df: DataFrame, key: Sequence[str], id_col: str
) -> DataFrame:
    """Map each distinct ``key`` in ``rows`` to the id of every matching member, for use in an exact-match join.

    Keys containing a null never match. If ``rows`` is small, ``members_df`` is scanned without a shuffle.
    """
    distinct_keys_df = rows.select(*key).distinct().alias("wanted")
    join_condition = [
        folded(f"wanted.{name}") == folded(f"member.{name}") for name in key
    ]
    return distinct_keys_df.join(members_df.alias("member"), join_condition).select(
        "wanted.*", id_col
    )


def build_id_lookup(
    rows: DataFrame, members_df: DataFrame, key: Sequence[str], id_col: str
) -> DataFrame:
    """Map each distinct ``key`` in either input to the smallest matching id in ``members_df``.

    Keys containing a null never match. The result has one row per spelling, for use in an exact-match join.
    """
    combined_df = members_df.select(*key, id_col).unionByName(
        rows.select(*key), allowMissingColumns=True
    )
    distinct_keys_df = (
        combined_df.filter(all_present(*key))
        .groupBy(*key)
        .agg(F.min(id_col).alias(id_col))
    )
    return distinct_keys_df.withColumn(
        id_col, F.min(id_col).over(normalized_text_window(*key))
    ).filter(all_present(id_col))


def prefilter_members(
    rows: DataFrame, members_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return a superset of the members whose normalized ``key`` occurs in ``rows``; see ``prefilter_for_join``."""
    join_keys = _build_join_keys(rows, key)
    return prefilter_for_join(
        members_df.withColumns(join_keys), rows.withColumns(join_keys), list(join_keys)
    ).select(members_df.columns)


def find_unmatched_rows(
    rows: DataFrame, members_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the ``rows`` whose normalized ``key`` has no match in ``members_df``."""
    join_keys = _build_join_keys(rows, key)
    member_keys_df = (
        prefilter_members(rows, members_df, key)
        .select(*key)
        .distinct()
        .withColumns(join_keys)
    )
    return (
        rows.withColumns(join_keys)
        .join(member_keys_df, list(join_keys), "left_anti")
        .select(rows.columns)
    )


def _build_join_keys(rows: DataFrame, key: Sequence[str]) -> dict[str, Column]:
    """Build the join columns for ``key``, normalizing string columns only."""
    string_columns = {name for name, dtype in rows.dtypes if dtype == "string"}
    return {
        f"_key_{name}": folded(name) if name in string_columns else col(name)
        for name in key
    }


def _build_canonical_mapping(rows: DataFrame, text: Sequence[str]) -> DataFrame:
    """Map each non-canonical spelling of a key to its canonical (binary minimum) spelling."""
    distinct_keys_df = rows.select(*text).filter(all_present(*text)).distinct()
    canonical_key = struct(
        *(F.min(name).over(normalized_text_window(*text)).alias(name) for name in text)
    )
    return materialize(
        distinct_keys_df.withColumn("_least", canonical_key).filter(
            col("_least") != struct(*text)
        )
    )


def _apply_canonical_mapping(
    rows: DataFrame, text: Sequence[str], mapping_df: DataFrame, hot: HotKeys
) -> DataFrame:
    joined_df = skew_aware_join(rows, mapping_df, list(text), "left", hot)
    return joined_df.withColumns(
        {name: coalesce(f"_least.{name}", name) for name in text}
    ).select(rows.columns)
