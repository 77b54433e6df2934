"""Pseudonymize PII and credentials with keyed surrogates that are consistent across the corpus.

Each surrogate is derived from an HMAC of the entity's value, so all tasks generate the same one without
a lookup. Spark then checks the surrogates for collisions with each other and with real values, and
retries only the few entities that collide. Only digests and shapes are shuffled or staged.
"""

import hmac
from collections.abc import Iterator, Mapping
from functools import partial, reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tillsight.llm.documents import (
    KEY_COLUMNS,
    document_key,
    unwrap_rows,
    sanitize_text,
    wrap_rows,
)
from tillsight.llm.pii_detection import (
    PERSON_PREFILTER_PATTERN,
    VALUE_PREFILTER_PATTERN,
    Mention,
    find_mentions,
)
from tillsight.llm.pii_surrogates import get_shape, match_format, generate_surrogate
from tillsight.llm.staging import staged
from tillsight.llm.tasks import batched_udf
from tillsight.operators.joins import broadcast_if_small, skew_safe_join

_MAX_ATTEMPTS = 64
_ENTITIES_TYPE = "array<struct<entity:string,kind:string,shape:string,real:string>>"
_REWRITTEN_SCHEMA = (
    "text string, replacements array<struct<kind:string,start:int,end:int>>"
)


def replace_pii(docs: DataFrame, secret: bytes) -> DataFrame:
    """Replace PII in ``text`` and add ``replacements``: each surrogate's ``kind``, ``start`` and ``end`` in the new text.

    Detects names; street, email and IP addresses; phone, card, account and social security numbers; and
    credentials. Surrogates preserve the original's kind, format, case, script and (for names) gender,
    and have valid check digits. All spellings of an entity map to the same surrogate, and a standalone
    surname stays consistent with the full name. Distinct entities get distinct surrogates, none of which
    matches a value detected in the corpus. The result is deterministic for a given ``secret`` and corpus.

    Text with no entities, including null or empty text, is returned unchanged with no replacements.
    """
    if not secret:
        raise ValueError("The secret must not be empty")
    entities_type, rewritten_type = (
        to_arrow_type(DataType.fromDDL(ddl))
        for ddl in (_ENTITIES_TYPE, _REWRITTEN_SCHEMA)
    )

    @F.arrow_udf(_ENTITIES_TYPE)
    def extract_entities(texts: pa.Array) -> pa.Array:
        entities_per_doc = (
            {_describe_mention(mention, secret) for mention in mentions}
            for _, mentions in _scan(texts)
        )
        return pa.array(
            [list(entities) for entities in entities_per_doc], entities_type
        )

    @F.arrow_udf(_REWRITTEN_SCHEMA)
    def rewrite_texts(texts: pa.Array, retries: pa.Array) -> pa.Array:
        attempts_per_doc = (
            {row["entity"]: row["attempt"] for row in rows or ()}
            for rows in retries.to_pylist()
        )
        rewritten = [
            _replace_mentions(*scan_result, attempts, secret)
            for scan_result, attempts in zip(_scan(texts), attempts_per_doc)
        ]
        return pa.array(rewritten, rewritten_type)

    extracted = docs.select(
        *document_key(),
        extract_entities.asNondeterministic()(sanitize_text()).alias("entities"),
    )
    doc_entities = staged(extracted.select(*KEY_COLUMNS, F.inline("entities")))
    retried_entities = staged(
        _resolve_collisions(doc_entities.drop(*KEY_COLUMNS).distinct(), secret)
    )
    affected_docs = skew_safe_join(
        doc_entities.select(*KEY_COLUMNS, "entity"),
        retried_entities,
        ["entity"],
        KEY_COLUMNS,
        "inner",
    )
    retries_by_doc = staged(
        affected_docs.groupBy(*KEY_COLUMNS).agg(
            F.collect_set(F.struct("entity", "attempt")).alias("redraws")
        )
    )
    wrapped = wrap_rows(docs).join(
        broadcast_if_small(retries_by_doc), KEY_COLUMNS, "left"
    )
    wrapped = wrapped.withColumn(
        "new", rewrite_texts.asNondeterministic()(sanitize_text("row.text"), "redraws")
    )
    return unwrap_rows(
        wrapped,
        {
            "text": F.coalesce("new.text", "row.text"),
            "replacements": F.col("new.replacements"),
        },
    )


def _resolve_collisions(entities: DataFrame, secret: bytes) -> DataFrame:
    """Return each ``entity`` that needed a retry and the ``attempt`` that produced a unique surrogate.

    A surrogate collides if it equals a real value or one that is already assigned. If several entities
    generate the same available value, it is assigned to the one with the smallest digest.
    """
    pending = staged(entities)
    reserved_values = [pending.select(F.col("real").alias("value"))]
    assignments = []
    for attempt in range(_MAX_ATTEMPTS):
        digest_udf = batched_udf(
            partial(_surrogate_digest, attempt=attempt, secret=secret), "string"
        )
        candidates = pending.select(
            "entity", digest_udf("kind", "shape", "entity").alias("value")
        )
        unique_candidates = candidates.groupBy("value").agg(
            F.min("entity").alias("entity")
        )
        resolved = staged(
            unique_candidates.join(
                reduce(DataFrame.union, reserved_values), "value", "left_anti"
            )
        )
        reserved_values.append(resolved.select("value"))
        assignments.append(resolved.select("entity", F.lit(attempt).alias("attempt")))
        pending = staged(pending.join(resolved, "entity", "left_anti"))
        if pending.isEmpty():
            return reduce(DataFrame.union, assignments).where(F.col("attempt") > 0)
    raise RuntimeError(
        f"Some entities found no free surrogate in {_MAX_ATTEMPTS} attempts"
    )


def _scan(texts: pa.Array) -> Iterator[tuple[str, list[Mention]]]:
    """Yield each text with its PII mentions. Texts that match neither prefilter skip decoding and are yielded as empty."""
    prefilter_masks = (
        pc.match_substring_regex(texts, pattern).to_pylist()
        for pattern in (VALUE_PREFILTER_PATTERN, PERSON_PREFILTER_PATTERN)
    )
    for text, check_values, check_persons in zip(texts, *prefilter_masks):
        decoded = text.as_py() if check_values or check_persons else ""
        yield decoded, find_mentions(decoded, check_values, check_persons)


def _hmac_digest(secret: bytes, *parts: str) -> str:
    return hmac.digest(secret, "\0".join(parts).encode(), "sha256")[:16].hex()


def _describe_mention(mention: Mention, secret: bytes) -> tuple[str, str, str, str]:
    entity = _hmac_digest(secret, mention.kind, mention.gender, mention.value)
    return entity, mention.kind, get_shape(mention), _hmac_digest(secret, mention.value)


def _surrogate_digest(
    kind: str, shape: str, entity: str, attempt: int, secret: bytes
) -> str:
    return _hmac_digest(secret, generate_surrogate(kind, shape, entity, attempt))


def _replace_mentions(
    text: str, mentions: list[Mention], attempts: Mapping[str, int], secret: bytes
) -> tuple:
    """Return the rewritten text (``None`` if there are no mentions) and the spans of its surrogates."""
    parts = []
    replacements = []
    read_pos = 0
    write_pos = 0
    for mention in mentions:
        entity, kind, shape, _ = _describe_mention(mention, secret)
        surrogate = generate_surrogate(kind, shape, entity, attempts.get(entity, 0))
        formatted = match_format(text[mention.start : mention.end], kind, surrogate)
        parts += [text[read_pos : mention.start], formatted]
        start = write_pos + mention.start - read_pos
        read_pos = mention.end
        write_pos = start + len(formatted)
        replacements.append((kind, start, write_pos))
    return "".join([*parts, text[read_pos:]]) if mentions else None, replacements
