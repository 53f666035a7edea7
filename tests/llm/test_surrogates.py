"""Tests for PII detection and replacement. All names, addresses, numbers and credentials are synthetic."""

import ipaddress
import re
from random import Random

import pyarrow as pa
import pyarrow.compute as pc
import pytest
import regex

from hostlake.llm.names import FAMILY, FEMALE, MALE
from hostlake.llm.personal_data import (
    ATTEMPTS_PER_LENGTH,
    PII_PREFILTER_PATTERN,
    find_mentions,
    match_formatting,
    generate_surrogate,
)
from hostlake.llm.surrogates import replace_personal_data
from tests.comparing import to_tuples
from tests.llm.corpora import documents, prose, words

KEY = b"made up for the test"

EXAMPLES = [
    ("email", "write to {}.", "Jo.Doe+7@mail.example.org"),
    ("email", "<{}>", "почта@пример.рф"),
    ("phone", "call +1 {} now", "(202) 555-0143"),
    ("phone", "+49 {}", "30 5550 1234"),
    ("phone", "tél. {}", "01 99 00 12 34"),
    ("ipv4", "from {}:80", "192.0.2.14"),
    ("ipv6", "[{}]", "2001:db8::8a2e:370"),
    ("card", "{}!!", "4111 1111 1111 1111"),
    ("card", "{}", "378282246310005"),
    ("iban", "IBAN {}.", "DE89 3704 0044 0532 0130 00"),
    ("national_id", "SSN {}", "078-05-1120"),
    ("access_key", "AKIA{}", "MADEUP0FOR0TESTS"),
    ("secret", 'token = "{}"', "00ff00ff00ff00ff"),
    ("secret", "PASSWORD={}$$$", "Made-up1"),
]


def shape(text):
    return regex.sub(
        r"\p{Lu}", "A", regex.sub(r"\p{Ll}", "a", re.sub("[0-9]", "9", text))
    )


def apply_surrogates(spark, texts, key=KEY):
    result_df = replace_personal_data(documents(spark, enumerate(texts)), key)
    return [text for _, text in sorted(to_tuples(result_df.select("doc_id", "text")))]


@pytest.mark.parametrize(("kind", "context", "original"), EXAMPLES)
def test_surrogate_is_valid_and_preserves_kind_and_format(kind, context, original):
    text = context.format(original)
    [mention] = find_mentions(text)
    assert (mention.kind, text[mention.start : mention.end]) == (kind, original)
    assert pc.match_substring_regex(pa.scalar(text), PII_PREFILTER_PATTERN).as_py()
    for attempt in range(10):
        surrogate = match_formatting(
            original, kind, generate_surrogate(KEY, kind, mention.value, attempt)
        )
        assert surrogate != original and surrogate.isascii() == original.isascii()
        assert shape(surrogate) == shape(original) or ipaddress.IPv6Address(surrogate)
        assert [
            detected[:3] for detected in find_mentions(context.format(surrogate))
        ] == [mention[:3]]
    assert generate_surrogate(KEY, kind, mention.value) != generate_surrogate(
        b"another", kind, mention.value
    )


@pytest.mark.parametrize(
    "text",
    [
        "Licensed under CC BY 4.0, version 1.2.3.4.5, on 2025-03-09 at 12:30:45.",
        "Order 4111111111111112 of 1741521600000 costs 1 234 567.89; 999.1.1.1 is no address.",
        "The secret: nobody knows. Anna went home. std::vector, New York and @handles stay.",
        "The San Antonio Spurs said so at St. Paul Cathedral. The Company wrote back.",
    ],
)
def test_no_false_positives_on_pii_like_text(text):
    assert find_mentions(text) == []


def test_adjacent_numbers_are_detected_separately():
    text = "+1 (202) 555-0143 192.0.2.14 4111111111111111 +1 (202) 555-0144 a@example.org 4111111111111111"
    assert [mention.kind for mention in find_mentions(text)] == [
        "phone",
        "ipv4",
        "card",
        "phone",
        "email",
        "card",
    ]


def test_name_surrogates_preserve_gender_script_and_coreference(spark):
    texts = [
        "Maria Quillon met John Quillon",
        "Ms. Quillon, or QUILLON",
        "Ольга Зорькова и Иван Зорьков",
    ]
    english, with_title, russian, greek = apply_surrogates(
        spark, [*texts, "Ελένη Ζορβάλου"]
    )
    surname = english.split()[1]
    assert (
        re.fullmatch(rf"\w+ {surname} met \w+ {surname}", english)
        and surname != "Quillon"
    )
    assert with_title == f"Ms. {surname}, or {surname.upper()}"
    assert regex.fullmatch(
        r"\p{Cyrillic}+ (\p{Cyrillic}+)ова и \p{Cyrillic}+ \1ов", russian
    )
    assert regex.fullmatch(r"\p{Greek}+ \p{Greek}+ου", greek)
    for text in (english, russian):
        assert [mention.kind for mention in find_mentions(text)][::2] == [FEMALE, MALE]
    assert not {"Maria", "John", "Ольга", "Иван", "Зорьков", "Ελένη"} & set(
        f"{english} {russian} {greek}".split()
    )


@pytest.mark.parametrize(
    ("text", "names"),
    [
        ("Kevin Brown said no.", {"Kevin": MALE, "Brown": FAMILY}),
        ("Dear Amanda Clark,", {"Amanda": FEMALE, "Clark": FAMILY}),
        ("Wei Zhang, 41, kept her seat.", {"Wei": FEMALE, "Zhang": FAMILY}),
        ("signed JOHN SMITH", {"JOHN": MALE, "SMITH": FAMILY}),
        ("これは山田太郎さんです。", {"山田太郎": FAMILY}),
        ("你好，王伟先生", {"王伟": FAMILY}),
    ],
)
def test_detects_unlisted_names_from_context(text, names):
    assert {
        text[start:end]: kind for start, end, kind, _ in find_mentions(text)
    } == names
    assert pc.match_substring_regex(pa.scalar(text), PII_PREFILTER_PATTERN).as_py()


def test_distinguishes_surname_from_identical_given_name():
    assert [
        mention.kind for mention in find_mentions("Mr Paul Thomas met Thomas Lee")
    ] == [MALE, FAMILY, MALE, FAMILY]


def test_name_replacement_propagates_across_documents_except_for_common_words(spark):
    texts = [
        "Maria Quillon",
        "Quillon's desk",
        "a poem by Priya Stone",
        "see Priya Raman",
    ]
    texts += ["Ольга Зорькова", "Зорькову"]
    common_word_texts = [
        "Stone walls, stone by stone",
        "John Monday",
        *["Monday again"] * 30,
    ]
    actual = apply_surrogates(spark, texts + common_word_texts)
    assert actual[1] == f"{actual[0].split()[1]}'s desk" != texts[1]
    assert (
        actual[3].split()[1] == actual[2].split()[3] != "Priya"
        and "Raman" not in actual[3]
    )
    assert actual[5] == f"{actual[4].split()[1][:-1]}у" != texts[5]
    assert [actual[6], *actual[8:]] == [common_word_texts[0], *common_word_texts[2:]]


def test_recall_and_precision_on_synthetic_names(spark):
    random, texts, expected = Random(7), [], set()
    templates = [
        "{} {} wrote",
        "by {} {}",
        "Dr {} {}",
        "{} {}, who",
        "{} {}",
        "{1}",
        "{0}",
        "ask {1}",
    ]
    for _ in range(100):
        full_name = [
            f"{name}{random.choice('xyq')}".title()
            for name in words(random, 2, "bra cho fyl jen wup zo hei")
        ]
        for template in random.sample(templates, 4):
            tokens = f"{prose(random, 20).capitalize()} {template.format(*full_name)} {prose(random, 9)}.".split()
            expected |= {
                (len(texts), i)
                for i, token in enumerate(tokens)
                if token.strip(",") in full_name
            }
            texts.append(f"{' '.join(tokens)} {prose(random, 3).title()}")
    pairs = (
        zip(old.split(), new.split(), strict=True)
        for old, new in zip(texts, apply_surrogates(spark, texts), strict=True)
    )
    replaced = {
        (doc_id, i)
        for doc_id, tokens in enumerate(pairs)
        for i, (old, new) in enumerate(tokens)
        if old != new
    }
    assert len(replaced & expected) > 0.9 * len(expected) and len(
        replaced & expected
    ) > 0.99 * len(replaced)


def test_surrogates_remain_unique_when_format_space_is_exhausted(spark):
    # Only 6,561 addresses have this format, too few for 4,000 originals plus 4,000 surrogates.
    addresses = [
        ".".join(f"{number:04d}")
        for number in range(10_000)
        if "0" not in f"{number:04d}"
    ][:4000]
    groups = [addresses[start : start + 100] for start in range(0, 4000, 50)]
    texts = apply_surrogates(spark, [" ".join(group) for group in groups])
    pairs = {
        pair
        for group, text in zip(groups, texts, strict=True)
        for pair in zip(group, text.split(), strict=True)
    }
    surrogates = {str(ipaddress.IPv4Address(surrogate)) for _, surrogate in pairs}
    assert len(pairs) == len(surrogates) == 4000 and not surrogates & set(addresses)


def test_edge_case_rows(spark):
    long_text = prose(Random(1), 100_000)
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, f"{long_text} 202-555-0143"),
        (None, "(202) 555 0143"),
        *[(5, "a@b.org")] * 2,
    ]
    docs_df = documents(spark, rows)
    result_df = replace_personal_data(docs_df, spans_column="surrogates")
    assert result_df.columns == [*docs_df.columns, "surrogates"]
    actual = sorted(to_tuples(result_df), key=lambda row: row[0] or 4.5)
    assert [row[2:-1] for row in actual] == [row[2:] for row in to_tuples(docs_df)]
    assert [(*row[:2], row[-1]) for row in actual[:3]] == [
        (*row, []) for row in rows[:3]
    ]
    assert actual[3][1][:-13] == long_text
    assert actual[3][-1] == [
        {"kind": "phone", "start": len(long_text) + 1, "end": len(long_text) + 13}
    ]
    assert (
        re.findall(r"\d", actual[3][1])
        == re.findall(r"\d", actual[4][1])
        != list("2025550143")
    )
    assert actual[5] == actual[6] and actual[5][1] != "a@b.org"


def test_replacement_is_deterministic_without_key_and_handles_empty_table(
    spark, caplog
):
    assert apply_surrogates(spark, ["jo@example.org"], key=None) == apply_surrogates(
        spark, ["jo@example.org"], key=None
    )
    assert apply_surrogates(spark, []) == [] and caplog.text.count("no secret key") == 2


def reference_surrogates(entities):
    """Assign each entity its first unused candidate surrogate, resolving collisions by attempt, then entity order."""
    used = {value for _, value in entities}
    mapping = {}
    attempts = range(1)
    passes = 0
    while pending := sorted(entities - mapping.keys()):
        candidates = {}
        for attempt in attempts:
            for entity in pending:
                candidates.setdefault(generate_surrogate(KEY, *entity, attempt), entity)
        for surrogate, entity in candidates.items():
            if surrogate not in used:
                mapping.setdefault(entity, surrogate)
        used = used | set(mapping.values())
        passes = passes + 1
        attempts = range(attempts.stop, passes * ATTEMPTS_PER_LENGTH)
    return mapping


def test_collision_resolution_matches_python_reference(spark):
    random = Random(9)
    pattern = re.compile(r"(?P<ipv4>\d\.\d\.\d\.\d)|(?P<email>[a-z]+@example\.org)")
    values = [".".join(random.choices("123456789", k=4)) for _ in range(900)]
    values += [f"{word}@example.org" for word in words(random, 100)]
    texts = [
        " ".join(
            f"{prose(random, 5)} from {value}" for value in random.sample(values, 4)
        )
        for _ in range(500)
    ]
    mapping = reference_surrogates(
        {
            (match.lastgroup, match[0])
            for text in texts
            for match in pattern.finditer(text)
        }
    )
    assert (
        sum(
            surrogate != generate_surrogate(KEY, *entity)
            for entity, surrogate in mapping.items()
        )
        > 30
    )
    expected = [
        pattern.sub(lambda match: mapping[match.lastgroup, match[0]], text)
        for text in texts
    ]
    assert apply_surrogates(spark, texts) == expected
