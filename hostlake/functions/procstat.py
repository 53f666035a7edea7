"""Parse and validate the CPU lines, labels and counters in ``/proc/stat``."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_position,
    array_remove,
    concat,
    get,
    lit,
    regexp_replace,
    size,
    split,
    struct,
    substr,
    transform,
    when,
)

from hostlake.functions.text import WHITE_SPACE, parse_strict_integer
from hostlake.schemas import CPU_COUNTER_COLUMNS

ALL_CPUS = "all"

# Matches a CPU line that deviates from the kernel's format. Values of up to 18 digits always fit in 64 bits.
_UNUSUAL_CPU_LINE = r"\ncpu(?![0-9]*+(?: ++[0-9]{1,18}+){8}[ \n])"


def is_cpu_line(line: Column) -> Column:
    """Check whether the line starts with ``cpu``, with no leading whitespace."""
    return line.startswith("cpu")


def line_tokens(line: Column) -> Column:
    """Split a line into tokens on Unicode whitespace."""
    return array_remove(split(line, f"{WHITE_SPACE}+"), "")


def cpu_label(tokens: Column) -> Column:
    """Return ``all`` for the aggregate line, otherwise the suffix after ``cpu`` in the first token."""
    name = get(tokens, 0)
    return when(name == "cpu", ALL_CPUS).otherwise(substr(name, lit(len("cpu") + 1)))


def counter_tokens(tokens: Column) -> dict[str, Column]:
    """Map each counter name to its raw token, or null if the line is too short. Extra tokens are ignored."""
    return {
        counter: get(tokens, position)
        for position, counter in enumerate(CPU_COUNTER_COLUMNS, start=1)
    }


def find_snapshot_error(snapshot: Column) -> Column:
    """Return the first error as ``struct<reject_reason, line_no, counter_no>``, or null for a valid snapshot.

    A single regex accepts snapshots in the standard format; only the rest are validated line by line.
    """
    text = concat(lit("\n"), snapshot)
    line_errors = transform(split(snapshot, "\n"), _find_line_error)
    return (
        when(snapshot.isNull(), _error_struct("read_error"))
        .when(~text.contains("\ncpu"), _error_struct("no_cpu_lines"))
        .when(text.rlike(_UNUSUAL_CPU_LINE), get(array_compact(line_errors), 0))
    )


def strip_boot_id_newline(boot_id: Column | str) -> Column:
    """Strip the single trailing newline that the kernel appends to the boot id."""
    return regexp_replace(boot_id, r"\n\z", "")


def _find_line_error(line: Column, index: Column) -> Column:
    counters = F.slice(line_tokens(line), 2, len(CPU_COUNTER_COLUMNS))
    first_invalid_pos = array_position(
        transform(counters, lambda token: parse_strict_integer(token).isNull()), True
    )
    return when(
        is_cpu_line(line),
        when(
            size(counters) < len(CPU_COUNTER_COLUMNS),
            _error_struct("too_few_fields", index + 1),
        ).when(
            first_invalid_pos > 0,
            _error_struct("bad_counter", index + 1, first_invalid_pos),
        ),
    )


def _error_struct(
    reason: str, line_no: Column | None = None, counter_no: Column | None = None
) -> Column:
    return struct(
        lit(reason).alias("reject_reason"),
        lit(line_no).cast("bigint").alias("line_no"),
        lit(counter_no).cast("bigint").alias("counter_no"),
    )
