"""Shared parsing utilities. Parsers operate row by row, so the same code supports batch and streaming."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    inline,
    lit,
    struct,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from hostlake.functions import json_values
from hostlake.schemas import REJECT

MEMBERS_COL = "members"

# Functions that convert a JSON member to a typed column, by field kind.
READERS = {
    "text": json_values.string_of,
    "integer": json_values.quoted_integer_of,
    "time": json_values.quoted_time_of,
    "message": json_values.message_of,
}


@dataclass(frozen=True)
class ParseResult:
    """Parser output: typed ``rows``, and ``rejects`` with a ``reject_reason``. Unpacks as ``(rows, rejects)``.

    ``classified`` holds both in one DataFrame: the row columns, plus a ``reject`` struct that is null for valid rows
    and otherwise holds the reject columns. If a parser omits it, the input is read twice.
    """

    rows: DataFrame
    rejects: DataFrame
    classified: DataFrame | None = None

    def __iter__(self) -> Iterator[DataFrame]:
        return iter((self.rows, self.rejects))

    @classmethod
    def of(cls, classified: DataFrame) -> Self:
        """Build a result by splitting a ``classified`` DataFrame into valid rows and rejects."""
        is_valid = col(REJECT).isNull()
        return cls(
            classified.where(is_valid).drop(REJECT),
            classified.where(~is_valid).select(f"{REJECT}.*"),
            classified,
        )

    def together(self) -> DataFrame:
        """Return rows and rejects in one DataFrame, so they can be stored in a single write."""
        if self.classified is not None:
            return self.classified
        return self.rows.unionByName(
            self.rejects.select(struct("*").alias(REJECT)), allowMissingColumns=True
        )


def reject_struct(*columns: str) -> Column:
    """Build a classified DataFrame's ``reject`` struct from ``columns``. It is null unless ``reject_reason`` is set."""
    return when(col("reject_reason").isNotNull(), struct(*columns)).alias(REJECT)


class PromotedField(NamedTuple):
    """A JSON key to promote to a column, and its kind, which must be a key of ``READERS``."""

    key: str
    kind: str


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add new columns like ``withColumns``, but avoid re-evaluating expensive expressions.

    Catalyst inlines a projected expression into every filter that uses it. It cannot inline the output
    of a generator, so these columns are computed once per row.
    """
    values = struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", inline(array(values)))


def with_members(rows: DataFrame, json_col: str) -> DataFrame:
    """Add ``members``, a map from key to variant. It is null unless ``json_col`` holds exactly one JSON object.

    Spark's parser ignores trailing content after the first value. To detect it, the text is wrapped in an array
    with its own hash as a sentinel, which is only the second element if there is no trailing content.
    """
    sentinel = xxhash64(json_col)
    cleaned_json = json_values.replace_lone_surrogates(col(json_col))
    parsed_array = try_parse_json(
        concat(lit("["), cleaned_json, lit(","), sentinel.cast("string"), lit("]"))
    )
    members = when(
        try_variant_get("_sealed", "$[1]", "bigint") == sentinel,
        try_variant_get("_sealed", "$[0]", "map<string,variant>"),
    )
    return with_columns_evaluated_once(
        rows.withColumn("_sealed", parsed_array), **{MEMBERS_COL: members}
    ).drop("_sealed")


def member(key: str) -> Column:
    """Look up a value in ``members`` by its exact key."""
    return col(MEMBERS_COL)[key]


def may_have_key(json_col: str, key: str) -> Column:
    """Cheaply check whether an ASCII-letter key may occur, literally or partly escaped, so most rows skip parsing."""
    hex_pattern = "|".join(sorted({f"{ord(character):04x}" for character in key}))
    is_escaped = col(json_col).contains("\\u") & col(json_col).rlike(
        rf"\\u(?i:{hex_pattern})"
    )
    return col(json_col).contains(f'{key}"') | is_escaped


def promoted_columns(fields: Mapping[str, PromotedField]) -> dict[str, Column]:
    """Return typed expressions that extract ``fields`` from ``members``, keyed by column name."""
    unknown_kinds = {kind for _, kind in fields.values()} - READERS.keys()
    if unknown_kinds:
        raise ValueError(
            f"unknown kinds {sorted(unknown_kinds)}; choose from {sorted(READERS)}"
        )
    return {name: READERS[kind](member(key)) for name, (key, kind) in fields.items()}
