"""Format-preserving pseudonymization of PII.

Each validated value is replaced using a keyed permutation of its format. The mapping is one-to-one and
deterministic across documents and runs, and needs no lookup table or shuffle. Anyone with the key can
restore the original values, so it must be kept secret.
"""

from collections.abc import Collection

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, size, when
from pyspark.sql.pandas.types import from_arrow_type

from wakeline.llm.feistel import Feistel
from wakeline.llm.personal_formats import FORMATS, PREFILTER_PATTERN

_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
_PSEUDONYMIZED_TYPE = pa.struct({"text": pa.string(), "spans": pa.list_(_SPAN_TYPE)})


def pseudonymize(
    docs: DataFrame, key: bytes, kinds: Collection[str] = tuple(FORMATS)
) -> DataFrame:
    """Pseudonymize ``text`` and add ``pii_spans``: each value's ``kind`` and zero-based, half-open character range.

    Text length and punctuation are preserved. Candidates that fail validation are left unchanged, such as
    30 February or a card number with a wrong check digit.

    Rows are processed independently, so null ids and duplicate rows pass through. A null text stays null
    and has no spans. Other columns are preserved, but an existing ``pii_spans`` column is overwritten.
    """
    return _apply_cipher(docs, Feistel(key), kinds)


def restore(
    docs: DataFrame, key: bytes, kinds: Collection[str] = tuple(FORMATS)
) -> DataFrame:
    """Reverse ``pseudonymize`` given the same key and kinds, even if texts were later split or concatenated.

    One case is ambiguous: a space-separated card number right after four digits that are not a year. One time
    in ten, its pseudonym also validates when read starting from those digits. ``restore_spans`` is unaffected.
    """
    return _apply_cipher(docs, Feistel(key, inverse=True), kinds)


def restore_spans(docs: DataFrame, key: bytes) -> DataFrame:
    """Reverse ``pseudonymize`` exactly, provided ``text`` and ``pii_spans`` have not been modified since.

    Only the recorded spans are used. Rows with empty or null spans are unchanged, as are all other columns.
    """
    cipher = Feistel(key, inverse=True)

    def restore_text(text: str, spans: list[dict]) -> str:
        characters = list(text)
        for span in spans:
            span_slice = slice(span["start"], span["end"])
            characters[span_slice] = FORMATS[span["kind"]].permute(
                text[span_slice], cipher
            )
        return "".join(characters)

    @arrow_udf("STRING")
    def restore_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), spans.to_pylist())
        return pa.array(
            [text and restore_text(text, row_spans) for text, row_spans in rows],
            pa.string(),
        )

    text_with_pii = when(size("pii_spans") > 0, col("text"))
    return docs.withColumn(
        "text", coalesce(restore_batch(text_with_pii, "pii_spans"), "text")
    )


def rewrite_text(
    text: str, cipher: Feistel, kinds: Collection[str] = tuple(FORMATS)
) -> tuple[str, list[tuple]]:
    """Return the text with valid PII values permuted, and their ``(kind, start, end)`` spans sorted by start."""
    characters = list(text)
    is_replaced = bytearray(len(text))
    spans = []
    for kind, (pattern, permute) in FORMATS.items():
        position = 0
        while kind in kinds and (match := pattern.search(text, position)):
            start, end = match.span("value")
            # A valid value may start inside a rejected candidate, e.g. a card number that follows a year.
            position = start + 1
            if not any(is_replaced[start:end]) and (
                pseudonym := permute(match["value"], cipher)
            ):
                characters[start:end], is_replaced[start:end] = pseudonym, b"\1" * (
                    end - start
                )
                spans.append((kind, start, end))
                position = end
    return "".join(characters), sorted(spans, key=lambda span: span[1])


def _apply_cipher(
    docs: DataFrame, cipher: Feistel, kinds: Collection[str]
) -> DataFrame:
    if unknown := set(kinds) - set(FORMATS):
        raise ValueError(f"Unknown kinds of personal data: {sorted(unknown)}")

    @arrow_udf(from_arrow_type(_PSEUDONYMIZED_TYPE))
    def rewrite(texts: pa.Array) -> pa.Array:
        is_candidate = (
            pc.match_substring_regex(texts, PREFILTER_PATTERN)
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        results = [
            (None, []),
            *(
                rewrite_text(text, cipher, kinds)
                for text in texts.filter(is_candidate).to_pylist()
            ),
        ]
        return pa.array(results, _PSEUDONYMIZED_TYPE).take(
            np.where(is_candidate, is_candidate.cumsum(), 0)
        )

    text = col("text").cast("string")
    rewritten = rewrite(text)
    return docs.withColumns(
        {"text": coalesce(rewritten["text"], text), "pii_spans": rewritten["spans"]}
    )
