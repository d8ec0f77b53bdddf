"""Column expressions and row helpers shared by the corpus operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    length,
    lit,
    log2,
    regexp_extract_all,
    replace,
    struct,
    transform,
    translate,
    when,
    zip_with,
)
from pyspark.sql.types import IntegralType

from blotter.operators.ordered import number_rows

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return coalesce(text, lit(""))


def find_all_matches(text: Column | str, pattern: str) -> Column:
    """Return all leftmost, non-overlapping matches of a pattern. Null text has no matches."""
    return regexp_extract_all(null_to_empty(text), lit(pattern), 0)


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters only, so that offsets are preserved."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def entropy(text: Column) -> Column:
    """Return the Shannon entropy in bits per character, or 0 for an empty text."""

    def compute_entropy(value: Column) -> Column:
        def add_term(acc: Column, character: Column) -> Column:
            probability = 1 - length(replace(value, character)) / length(value)
            return acc - probability * log2(probability)

        return aggregate(
            array_distinct(find_all_matches(value, "(?s).")), lit(0.0), add_term
        )

    # Bind the text to a lambda variable so Spark does not re-evaluate it for every character.
    return transform(array(text), compute_entropy)[0]


def common_prefix_length(first: Column, second: Column) -> Column:
    """Return the length of the common prefix of two arrays, which must not contain nulls."""
    is_equal = zip_with(first, second, lambda a, b: a.eqNullSafe(b))
    return (array_position(concat(is_equal, lit([False])), False) - 1).cast("int")


def pack_rows(df: DataFrame, **extra_cols: Column) -> DataFrame:
    """Nest the input columns in a `row` struct to avoid name collisions, and add `extra_cols`."""
    aliased_cols = [column.alias(name) for name, column in extra_cols.items()]
    return df.select(struct("*").alias("row"), *aliased_cols)


def unpack_rows(df: DataFrame, result_cols: dict[str, Column]) -> DataFrame:
    """Expand the `row` struct and add `result_cols`, replacing same-named columns in place."""
    row = col("row")
    columns = {
        name.lower(): row[name].alias(name) for name in df.schema["row"].dataType.names
    }
    columns |= {
        name.lower(): column.alias(name) for name, column in result_cols.items()
    }
    return df.select(*columns.values())


def assign_doc_keys(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Return `doc, row, text`, where `doc` is a unique, ordered key for each input row.

    Unique, non-null integer ids are used as is. Otherwise rows are numbered by id (nulls last) and
    then by text. Every row is thus a separate document, and a duplicate row counts as a later copy.
    """
    packed_df = pack_rows(docs, text=col(text_col))
    doc_id = col("row")[id_col]
    ids = docs.select(col(id_col).alias("id"))
    if isinstance(ids.schema["id"].dataType, IntegralType):
        invalid_ids = (
            ids.groupBy("id").count().filter(col("id").isNull() | (col("count") > 1))
        )
        if invalid_ids.isEmpty():
            return packed_df.select(doc_id.cast("bigint").alias("doc"), "row", "text")
    return number_rows(packed_df, [doc_id.asc_nulls_last(), "text"], "doc")


def apply_text_edits(
    keyed_df: DataFrame,
    marks: DataFrame,
    edit_fn: Callable[..., Column],
    text_col: str | None = None,
) -> DataFrame:
    """Join `marks` to the rows on `doc` and add the fields of the struct `edit_fn(text, marks)`.

    If `text_col` is given, the struct's `text` field overwrites that column. Null texts stay null.
    """
    mark = struct(*(name for name in marks.columns if name != "doc"))
    marks_by_doc = (
        marks.repartition("doc").groupBy("doc").agg(collect_list(mark).alias("marks"))
    )
    edited_df = keyed_df.join(marks_by_doc, "doc", "left").withColumn(
        "edited", edit_fn("text", "marks")
    )
    result_cols = {
        name: col("edited")[name] for name in edited_df.schema["edited"].dataType.names
    }
    if text_col is not None:
        text = when(col("text").isNotNull(), result_cols.pop("text").cast("string"))
        result_cols = {text_col: text, **result_cols}
    return unpack_rows(edited_df, result_cols)
