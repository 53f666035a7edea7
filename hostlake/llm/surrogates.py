"""Pseudonymize personal data (PII) with realistic synthetic surrogates, so that the text still reads naturally.

Names keep their script and gender; addresses, numbers and secrets keep their format. Across the whole corpus, an
entity always maps to the same surrogate, no two entities share one, and no surrogate equals a detected real value.

A surrogate is a keyed function of the entity, so tasks can compute it independently. Spark checks all surrogates for
collisions, and only the few that had to be regenerated are joined back to the documents, along with the gazetteer
names that cannot be detected from a document alone.
"""

import hashlib
import logging
from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_xor,
    coalesce,
    col,
    collect_set,
    lit,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from hostlake.llm.corpus import decode_texts, digest, null_to_empty
from hostlake.llm.known_names import build_name_gazetteer
from hostlake.llm.personal_data import (
    ATTEMPTS_PER_LENGTH,
    PII_PREFILTER_PATTERN,
    find_mentions,
    match_formatting,
    replace_spans,
    generate_surrogate,
)
from hostlake.session import ScratchSpace, materialize

log = logging.getLogger(__name__)

_ENTITY_KEY_COLUMNS = ["kind", "value"]
_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
_REWRITE_RESULT_TYPE = pa.struct(
    {"text": pa.string(), "surrogates": pa.list_(_SPAN_TYPE)}
)


def replace_personal_data(
    docs: DataFrame, key: bytes | None = None, spans_column: str | None = None
) -> DataFrame:
    """Replace PII with surrogates throughout the ``text`` column, preserving all rows and other columns.

    ``spans_column`` adds or replaces a column with the ``kind, start, end`` of each surrogate, as character offsets
    into the new text. Null and empty texts, and those without PII, are unchanged and have no spans. Ids are not used,
    so they may be null or duplicated. When entities collide on a surrogate, the one that sorts first keeps it. Empty
    input returns no rows.

    With the same secret ``key``, an entity gets the same surrogate across corpora, barring collisions. If no key is
    given, one is derived from all detected entities and a warning is logged. Reruns are still deterministic, but the
    key is only as hard to guess as the set of entities, and changing any entity changes every surrogate.
    """
    text_digest = digest(null_to_empty("text")).alias("digest")
    with ScratchSpace() as scratch:
        detected = docs.select(text_digest, "text").mapInArrow(
            _extract_entities, "digest binary, kind string, value string"
        )
        detected = scratch.write(detected)
        known_names = scratch.write(
            build_name_gazetteer(docs.select(text_digest, "text"), detected, scratch)
        )
        mentions = detected.union(known_names)
        entities = scratch.write(mentions.select(*_ENTITY_KEY_COLUMNS).distinct())
        key = key or _derive_key(entities)
        regenerated = assign_unique_surrogates(entities, key, scratch).where(
            "attempt > 0"
        )
        hints = mentions.join(regenerated, _ENTITY_KEY_COLUMNS).unionByName(
            known_names, allowMissingColumns=True
        )
        hints_agg = collect_set(struct(*_ENTITY_KEY_COLUMNS, "surrogate")).alias(
            "notes"
        )
        hints_by_text = materialize(hints.groupBy("digest").agg(hints_agg))

    def rewrite_batch(texts: pa.Array, hints: pa.Array) -> pa.Array:
        results = [(None, [])] * len(texts)
        for row, text in _iter_pii_candidates(texts, hints.is_valid()):
            results[row] = _rewrite_text(text, hints[row].as_py() or [], key)
        return pa.array(results, _REWRITE_RESULT_TYPE)

    with_hints = docs.select(text_digest, struct("*").alias("row")).join(
        hints_by_text, "digest", "left"
    )
    rewritten = arrow_udf(rewrite_batch, from_arrow_type(_REWRITE_RESULT_TYPE))(
        "row.text", "notes"
    )
    row = col("row").withField("text", coalesce("new.text", "row.text"))
    if spans_column:
        row = row.withField(spans_column, col("new.surrogates"))
    return (
        with_hints.select("row", rewritten.alias("new"))
        .select(row.alias("row"))
        .select("row.*")
    )


def assign_unique_surrogates(
    entities: DataFrame, key: bytes, scratch: ScratchSpace
) -> DataFrame:
    """Return ``kind, value, attempt, surrogate`` for distinct entities. Surrogates are unique and never real values.

    Entities that collide are retried, with multiple attempts per pass. Each pass allows longer surrogates, so the
    loop terminates even when a format's value space is exhausted.
    """
    reserved = entities.select(col("value").alias("surrogate"))
    assignments = []
    pending, attempts = entities, range(1)
    while not assignments or not pending.isEmpty():
        generate_candidates = partial(
            _generate_surrogate_candidates, key=key, attempts=attempts
        )
        candidates = pending.mapInArrow(
            generate_candidates,
            "kind string, value string, attempt long, surrogate string",
        )
        deduplicated = candidates.groupBy("surrogate").agg(
            F.min(struct("attempt", *_ENTITY_KEY_COLUMNS)).alias("claim")
        )
        available = deduplicated.join(reserved, "surrogate", "anti").select(
            "surrogate", "claim.*"
        )
        earliest = available.groupBy(*_ENTITY_KEY_COLUMNS).agg(
            F.min(struct("attempt", "surrogate")).alias("earliest")
        )
        assignments.append(
            scratch.write(earliest.select(*_ENTITY_KEY_COLUMNS, "earliest.*"))
        )
        pending = scratch.write(
            pending.join(assignments[-1], _ENTITY_KEY_COLUMNS, "anti")
        )
        reserved = reserved.union(assignments[-1].select("surrogate"))
        attempts = range(attempts.stop, len(assignments) * ATTEMPTS_PER_LENGTH)
    return reduce(DataFrame.union, assignments)


def _derive_key(entities: DataFrame) -> bytes:
    log.warning(
        "no secret key was given for the surrogates, so it is derived from the corpus and changes with it"
    )
    checksums = entities.agg(
        *(bit_xor(xxhash64(lit(salt), *_ENTITY_KEY_COLUMNS)) for salt in range(4))
    ).first()
    return hashlib.sha256(repr(tuple(checksums)).encode()).digest()


def _iter_pii_candidates(
    texts: pa.Array, has_hints: pa.Array | bool = False
) -> Iterator[tuple[int, str]]:
    """Iterate over (row index, text) for texts that match the PII prefilter or are flagged in ``has_hints``."""
    rows = np.flatnonzero(
        pc.or_(
            pc.match_substring_regex(texts, PII_PREFILTER_PATTERN).fill_null(False),
            has_hints,
        )
    )
    return zip(rows.tolist(), decode_texts(texts.take(rows)), strict=True)


def _extract_entities(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.struct(
        {"digest": pa.binary(), "kind": pa.string(), "value": pa.string()}
    )
    for batch in batches:
        digests = batch["digest"].to_pylist()
        detected = {
            (digests[row], mention.kind, mention.value)
            for row, text in _iter_pii_candidates(batch["text"])
            for mention in find_mentions(text)
        }
        yield pa.RecordBatch.from_struct_array(pa.array(sorted(detected), schema))


def _generate_surrogate_candidates(
    batches: Iterable[pa.RecordBatch], key: bytes, attempts: range
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        entities = list(
            zip(batch["kind"].to_pylist(), batch["value"].to_pylist(), strict=True)
        )
        for attempt in attempts:
            with_attempt = batch.append_column(
                "attempt", pa.repeat(attempt, len(batch))
            )
            yield with_attempt.append_column(
                "surrogate",
                [generate_surrogate(key, *entity, attempt) for entity in entities],
            )


def _rewrite_text(
    text: str, hints: list[dict[str, str]], key: bytes
) -> tuple[str | None, list[tuple]]:
    """Return the rewritten text (None if unchanged) and the spans of its surrogates.

    A hint with a surrogate overrides the default for an entity that collided. A hint without one is a gazetteer name.
    """
    surrogates = {
        (hint["kind"], hint["value"]): hint["surrogate"]
        for hint in hints
        if hint["surrogate"]
    }
    known_names = [
        (hint["kind"], hint["value"]) for hint in hints if not hint["surrogate"]
    ]
    replacements, spans, shift = [], [], 0
    for start, end, kind, value in find_mentions(text, known_names):
        if (kind, value) not in surrogates:
            surrogates[kind, value] = generate_surrogate(key, kind, value)
        formatted = match_formatting(text[start:end], kind, surrogates[kind, value])
        replacements.append((start, end, formatted))
        spans.append((kind, start + shift, start + shift + len(formatted)))
        shift += len(formatted) - (end - start)
    return replace_spans(text, replacements) if replacements else None, spans
