"""Parsing and encoding of quote documents.

A quote document is one JSON object with a metadata object (``2. Symbol``
names the ticker) and a series object mapping bar times to five string
leaves.  Documents are parsed once with a declared schema; text that is not one
JSON object gives null.  Series entries keep their
order and repeated keys, so the flatten can report the position of every
entry and choose the later of two entries with the same key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType, VariantType

from barwise.schemas import (
    ERROR_KEY, INFORMATION_KEY, LEAF_KEYS, META_KEY, QUOTE_DOCUMENT,
    RESPONSE_ENVELOPE, SERIES_KEY, SYMBOL_KEY,
)

# Responses that pass the rate-limit, error and empty screens.
ACCEPTED_STATUSES = ["ok", "unrecognized"]


def _only_object(text: Column, schema: StructType, then=lambda doc: doc) -> Column:
    """The text's one JSON object, or null if the text is anything else or more.

    The text is read as the content of an array, which shows whatever follows the
    object.  A value of an unexpected type reads as null.
    """
    found = F.from_json(F.concat(F.lit("["), text, F.lit("]")), ArrayType(schema))
    return F.transform(F.array(found), lambda docs: F.when(F.size(docs) == 1, then(F.get(docs, F.lit(0)))))[0]


def parse_document(text: Column) -> Column:
    """Parse JSON text into the quote-document struct; null if it is not one object."""
    def with_series(doc: Column) -> Column:
        # One entry that is no object makes the whole series null; then its entries are
        # read one by one, and the odd one has no leaves.
        entries = F.from_json(text, StructType([StructField(SERIES_KEY, MapType(StringType(), VariantType()))]))
        series = F.transform_values(entries[SERIES_KEY], lambda _, entry: F.struct(
            *[F.try_variant_get(entry, f"$['{k}']", "string").alias(k) for k in LEAF_KEYS]))
        again = F.struct(*[(series if f.name == SERIES_KEY else doc[f.name]).alias(f.name) for f in QUOTE_DOCUMENT])
        return F.when(doc.isNull() | doc[SERIES_KEY].isNotNull(), doc).otherwise(again)

    return _only_object(text, QUOTE_DOCUMENT, with_series)


def parse_envelope(text: Column) -> Column:
    """Parse JSON text into the response envelope (top-level keys only)."""
    return _only_object(text, RESPONSE_ENVELOPE)


def is_malformed(doc: Column) -> Column:
    """True when the parsed text was not one JSON object."""
    return doc.isNull()


def _variant_is_string(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v) == F.lit("STRING"), F.lit(False))


def document_symbol(doc: Column) -> Column:
    """``Meta Data`` / ``2. Symbol`` as written when it is a JSON string, else null."""
    v = doc[META_KEY][SYMBOL_KEY]
    return F.when(_variant_is_string(v), F.variant_get(v, "$", "string"))


def entry_count(doc: Column) -> Column:
    """Number of series entries as written, repeated keys each counted; 0 without a series."""
    s = doc[SERIES_KEY]
    return F.when(s.isNull(), F.lit(0)).otherwise(F.size(s)).cast("bigint")


def message_status(doc: Column, symbol: Column) -> Column:
    """Status of a topic message: malformed_json, missing_symbol, missing_series or ok."""
    return (F.when(is_malformed(doc), F.lit("malformed_json"))
            .when(symbol.isNull() | (symbol == F.lit("")), F.lit("missing_symbol"))
            .when(doc[SERIES_KEY].isNull(), F.lit("missing_series"))
            .otherwise(F.lit("ok")))


def response_status(env: Column, text: Column) -> Column:
    """Status of a landed provider response.

    ``env`` is the parsed envelope.  ``Information`` and ``Error Message``
    are variants, which are non-null whenever the key is present, even
    with a JSON null value.  The two quote keys are present when their
    object parsed; only for the rare response where one of them did not is
    the key list read, so a present key with a null or non-object value
    still counts as present and ``{}`` is told apart from other objects.
    """
    info = env[INFORMATION_KEY]
    rate_limited = _variant_is_string(info) & F.coalesce(
        F.variant_get(info, "$", "string").contains("rate limit"), F.lit(False))
    keys = F.json_object_keys(text)
    has_meta = env[META_KEY].isNotNull() | F.coalesce(
        F.array_contains(keys, F.lit(META_KEY)), F.lit(False))
    has_series = env[SERIES_KEY].isNotNull() | F.coalesce(
        F.array_contains(keys, F.lit(SERIES_KEY)), F.lit(False))
    known_absent = (env[META_KEY].isNull() & env[SERIES_KEY].isNull()
                    & info.isNull() & env[ERROR_KEY].isNull())
    no_keys = known_absent & keys.isNotNull() & (F.size(keys) == F.lit(0))
    return (F.when(is_malformed(env), F.lit("malformed"))
            .when(rate_limited, F.lit("rate_limited"))
            .when(env[ERROR_KEY].isNotNull(), F.lit("error"))
            .when(no_keys, F.lit("empty"))
            .when(~(has_meta & has_series), F.lit("unrecognized"))
            .otherwise(F.lit("ok")))


def series_entries(doc: Column) -> Column:
    """The series as an array of (key, leaves) entries in document order."""
    return F.map_entries(doc[SERIES_KEY])


def is_last_occurrence(keys: Column, key: Column, pos: Column) -> Column:
    """True when the entry at 0-based ``pos`` is the last one with its key.

    ``keys`` is the array of all entry keys of the document; the last
    occurrence is found from the reversed array, so no shuffle is needed.
    """
    return (F.size(keys) - F.array_position(F.reverse(keys), key)) == pos


def leaf(leaves: Column, i: int) -> Column:
    """The i-th string leaf (open, high, low, close, volume) of a bar."""
    return leaves[LEAF_KEYS[i]]


def renest_document(symbol: Column, ts_text: Column, values: list[Column]) -> Column:
    """JSON text of a one-bar document with numeric leaves."""
    bar = F.struct(*[v.alias(k) for v, k in zip(values, LEAF_KEYS)])
    doc = F.struct(
        F.create_map(F.lit(SYMBOL_KEY), symbol).alias(META_KEY),
        F.create_map(ts_text, bar).alias(SERIES_KEY))
    return F.to_json(doc, {"ignoreNullFields": "false"})

