"""Recovers complete records from lines that were quarantined as malformed.

An exporter that drops a newline, or restarts mid-record, writes several values on one line.
Ingestion rejects the entire line, even though some of its records are intact.
"""

import json
import re

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, pandas_udf, posexplode

from hostlake.operators.journal import MALFORMED, parse_lines
from hostlake.sources.tables import read_table

# Matches an escaped backslash or quote, a quote, a brace that can open an object, or a closing brace.
_JSON_TOKEN_PATTERN = re.compile(r'\\[\\"]|"|\{(?=[ \t\r\n]*+["}])|\}')


def salvage_records(rejects: DataFrame) -> DataFrame:
    """Extract valid records from the malformed journal lines in ``rejects``, keyed by ``line_id`` and ``piece``."""

    @pandas_udf("array<string>")
    def extract_objects(lines: pd.Series) -> pd.Series:
        return lines.map(whole_objects)

    malformed = rejects.where(col("reject_reason") == MALFORMED)
    candidates = malformed.select(
        "host", "line_id", posexplode(extract_objects("line")).alias("piece", "line")
    )
    return parse_lines(candidates).rows


def whole_objects(line: str) -> list[str]:
    """Return the outermost substrings of ``line`` that are valid JSON objects, in linear time.

    After a truncated record, opening and closing quotes are indistinguishable. However, an object's structural braces
    all follow an even number of quotes or all an odd number, so braces are matched for both parities in one pass.
    """
    stacks, spans, parity = ([], []), ([], []), 0
    for token in _JSON_TOKEN_PATTERN.finditer(line):
        if token[0] == '"':
            parity ^= 1
        elif token[0] == "{":
            stacks[parity].append((token.start(), len(spans[parity])))
        elif token[0] == "}" and stacks[parity]:
            start, first_nested = stacks[parity].pop()
            if _is_json_object(line, start, spans[parity][first_nested:], token.end()):
                spans[parity][first_nested:] = [(start, token.end())]
            else:
                stacks[parity].clear()

    objects, last_end = [], 0
    for start, end in sorted(spans[0] + spans[1]):
        if start >= last_end:
            objects.append(line[start:end])
            last_end = end
    return objects


def _is_json_object(
    line: str, start: int, nested_spans: list[tuple[int, int]], end: int
) -> bool:
    """Check that ``line[start:end]`` is valid JSON, without reparsing the already validated ``nested_spans``."""
    offsets = [start, *(offset for span in nested_spans for offset in span), end]
    try:
        json.loads(
            "{}".join(
                line[low:high]
                for low, high in zip(offsets[::2], offsets[1::2], strict=True)
            )
        )
    except (ValueError, RecursionError):
        return False
    return True


def journal_salvage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recover intact records from raw lines with concatenated records, truncated records or trailing garbage."""
    return salvage_records(
        parse_lines(read_table(spark, tables_dir, "journal_raw")).rejects
    )
