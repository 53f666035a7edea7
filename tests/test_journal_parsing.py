"""Tests for the journal parser: explicit cases, plus property-based checks against a Python reference."""

import codecs
import json
import re
import time

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from hostlake.operators.journal import OPTIONAL_FIELDS, REQUIRED_FIELDS, parse_lines
from hostlake.operators.parsing import PromotedField, promoted_columns
from hostlake.plans.ingest.salvage import salvage_records, whole_objects
from hostlake.schemas import JOURNAL
from tests.comparing import assert_same_rows, to_tuples
from tests.rows import ABSENT, NOON, export_line, make_raw_journal_df

codecs.register_error("mark_invalid", lambda error: ("\udc00", error.start + 1))

hypothesis_settings = settings(
    max_examples=5,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)


def column(spark, lines, column_name):
    return [
        value
        for (value,) in to_tuples(
            parse_lines(make_raw_journal_df(spark, lines))
            .rows.sort("line_id")
            .select(column_name)
        )
    ]


def test_full_record_populates_every_column(spark):
    line = export_line(
        9,
        MESSAGE="up",
        PRIORITY="6",
        SYSLOG_FACILITY="3",
        SYSLOG_IDENTIFIER="api",
        _SYSTEMD_UNIT="api.service",
        _PID="41",
        _UID="0",
        _COMM="apid",
        _BOOT_ID="b1",
        _TRANSPORT="stdout",
        _EXE="/bin/api",
    )
    parsed_df = parse_lines(make_raw_journal_df(spark, [line])).rows.select(
        *JOURNAL.names
    )
    required = ("h", "c9", 77, NOON, 9, "s")
    optional = ("up", 6, 3, "api", "api.service", 41, 0, "apid", "b1", "stdout")
    assert to_tuples(parsed_df) == [(*required, *optional, '{"_EXE":"/bin/api"}')]


def test_minimal_records_have_nulls_and_empty_fields_and_are_not_deduplicated(spark):
    parsed_df = parse_lines(make_raw_journal_df(spark, [export_line()] * 3)).rows
    assert (
        to_tuples(parsed_df.select(*OPTIONAL_FIELDS, "fields"))
        == [(*[None] * 10, "{}")] * 3
    )


def test_reject_reasons(spark):
    # The corrupt lines are synthetic.
    valid_line = export_line()
    expected_reasons = {
        export_line(__CURSOR="", __SEQNUM_ID=""): None,
        f" \t{valid_line}\r\n": None,
        "": None,
        " \t\r": None,
        "null": "bad_ts",
        "{}": "bad_ts",
        export_line(__REALTIME_TIMESTAMP=5): "bad_ts",
        export_line(__MONOTONIC_TIMESTAMP="1.0", __SEQNUM="x"): "bad_monotonic_ts",
        export_line(__SEQNUM=ABSENT, __CURSOR=ABSENT): "bad_seqnum",
        valid_line[:-1] + ',"__SEQNUM":null}': "bad_seqnum",
        export_line(__SEQNUM_ID=["s"]): "bad_seqnum_id",
        export_line(__CURSOR=ABSENT, __cursor="c"): "bad_cursor",
    }
    malformed = [
        "[1]",
        "7",
        '"text"',
        "\u00a0",
        "null null",
        valid_line[:-1],
        valid_line + valid_line,
        f"{valid_line},{valid_line}",
        valid_line + "]",
    ]
    malformed += [
        valid_line + "] x",
        valid_line[:-1] + ",}",
        valid_line[:-1] + ',"n":NaN}',
        valid_line.replace('"', "'"),
        "\ufeff" + valid_line,
    ]
    expected_reasons |= dict.fromkeys(malformed, "malformed_json")

    parsed_df, rejects_df = parse_lines(make_raw_journal_df(spark, expected_reasons))
    assert dict(to_tuples(rejects_df.select("line", "reject_reason"))) == {
        k: v for k, v in expected_reasons.items() if v
    }
    assert parsed_df.count() == 2


def test_integers_must_be_plain_decimal_strings(spark):
    valid = {
        "+5": 5,
        "007": 7,
        "-1": -1,
        "0" * 30 + "1": 1,
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
    }
    invalid = [
        6,
        " 6",
        "6\n",
        "6.0",
        "",
        "+",
        "1e3",
        "\u0666",
        "0x6",
        str(2**63),
        True,
        None,
    ]
    lines = [export_line(PRIORITY=value) for value in [*valid, *invalid]]
    assert column(spark, lines, "priority") == [*valid.values(), *[None] * len(invalid)]
    assert set(column(spark, lines, "fields")) == {"{}"}


def test_unpaired_surrogate_becomes_replacement_character(spark):
    lines = [
        export_line(MESSAGE=text)
        for text in ("a\ud800b", "\udc00\U0001f331\ud83c", "\\ud800")
    ]
    assert column(spark, lines, "message") == [
        "a\ufffdb",
        "\ufffd\U0001f331\ufffd",
        "\\ud800",
    ]


def test_fields_are_canonical_json(spark):
    line = (
        export_line()[:-1]
        + r', "b" : "<\u001B\\u001B\/", "a":1, "a":[2,{"z":null,"y":true}]}'
    )
    assert column(spark, [line], "fields") == [
        r'{"a":[2,{"y":true,"z":null}],"b":"\u003c\u001b\\u001B/"}'
    ]


def test_long_lines_are_parsed_without_truncation(spark):
    text = 'word "quoted" \\ ' * 200_000
    lines = [export_line(MESSAGE=text), export_line(MESSAGE=[255, 97] * 50_000)]
    assert column(spark, lines, "message") == [text, "\ufffda" * 50_000]


def test_intact_records_are_salvaged_from_corrupt_lines(spark):
    # The corrupt lines are synthetic.
    line1 = export_line(1, MESSAGE='}{"')
    line2 = export_line(2, nested={"a": {}})
    line3 = export_line(3)
    lines = [
        f"{line1}{line2} {line3}",
        line1[:30] + line2,
        line3 + "] x",
        line1,
        "{" * 5000,
        line1[:-1],
        '{"a":1}{"b":2}',
        "",
    ]
    salvaged_df = salvage_records(
        parse_lines(make_raw_journal_df(spark, lines)).rejects
    )
    assert_same_rows(
        to_tuples(salvaged_df.select("line_id", "piece", "seqnum", "message")),
        [
            (0, 0, 1, '}{"'),
            (0, 1, 2, None),
            (0, 2, 3, None),
            (1, 0, 2, None),
            (2, 0, 3, None),
        ],
    )


@pytest.mark.parametrize(
    ("opening", "closing"),
    [("{", ""), ("{", "}"), ('{"a":', ""), ('{"a":', "}"), ('{""', "}")],
)
def test_salvage_takes_linear_time(opening, closing):
    # Generate about 1 MiB of malformed JSON.
    repeats = 2**20 // len(opening + closing)
    start_time = time.process_time()
    assert whole_objects(f"{opening * repeats}x{closing * repeats}{export_line()}") == [
        export_line()
    ]
    assert time.process_time() - start_time < 2


def test_unknown_promoted_field_kind_raises():
    with pytest.raises(ValueError, match="unknown kinds"):
        promoted_columns({"size": PromotedField("SIZE", "float")})


@hypothesis_settings
@given(
    st.lists(
        st.lists(
            st.sampled_from(b"a~01\x80\x90\xa0\xbd\xbf\xc2\xe0\xed\xef\xf0\xf4\xff")
        ),
        min_size=150,
    )
)
def test_byte_messages_match_python_reference(spark, messages):
    expected = [
        re.sub("\udc00+", "\ufffd", bytes(data).decode(errors="mark_invalid"))
        for data in messages
    ]
    assert (
        column(spark, [export_line(MESSAGE=data) for data in messages], "message")
        == expected
    )


texts = st.text(
    'aZu0B"\\/<>&\x00\x0b\x1f\x7f\n\u2028\u2029é\ud7ff\ue000\uffff\U0001f331',
    max_size=4,
)
values = st.recursive(
    st.none() | st.booleans() | st.integers(-(2**53), 2**53) | texts,
    lambda children: st.lists(children, max_size=2)
    | st.dictionaries(texts, children, max_size=3),
    max_leaves=4,
)


@hypothesis_settings
@given(
    st.lists(st.dictionaries(texts | st.just("_PID"), values, max_size=4), min_size=60)
)
def test_fields_match_python_reference(spark, extras):
    promoted_keys = {
        field.key for field in (REQUIRED_FIELDS | OPTIONAL_FIELDS).values()
    }

    def to_canonical_json(fields):
        remaining_fields = {
            key: value for key, value in fields.items() if key not in promoted_keys
        }
        text = json.dumps(
            remaining_fields, sort_keys=True, separators=(",", ":"), ensure_ascii=False
        )
        return re.sub(
            "[<>&\u2028\u2029]", lambda match: f"\\u{ord(match[0]):04x}", text
        )

    assert column(
        spark, [export_line(**fields) for fields in extras], "fields"
    ) == list(map(to_canonical_json, extras))
