"""Parse JSON service responses of any size without losing numeric precision.

This is the only step of the lookup log jobs that runs in Python. Spark's built-in JSON functions
return null for both very large and malformed values, ignore trailing text after the first value,
and convert numbers in scientific notation through floating point.

Large bodies are decoded one window at a time, in two passes: the first validates the whole body and
the second yields its features in batches. Memory usage therefore stays close to the raw body size.
"""

from __future__ import annotations

import codecs
import json
import re
from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from decimal import Decimal
from itertools import islice
from typing import NamedTuple

import pyarrow as pa

#: Maximum number of exponent digits for a number to be expanded to plain decimal notation.
EXPONENT_DIGITS = 4

#: Number of bytes decoded at a time. The window grows if a single feature is larger.
WINDOW_BYTES = 2 * 1024 * 1024

_WHITESPACE_PATTERN = re.compile(r"[ \t\n\r]*")


class ParsedResponse(NamedTuple):
    """A parsed response whose body is exactly one JSON object.

    Attributes:
        feature_count: Length of the ``features`` array, or None if there is no such array.
        truncated: Whether the service reported that it omitted features.
        batches: Batches of feature attributes, with numbers as plain decimal strings.
    """

    feature_count: int | None
    truncated: bool
    batches: Iterable[list[dict]]


def parse_response(
    body: bytes | pa.Buffer, window: int = WINDOW_BYTES
) -> ParsedResponse | None:
    """Parse a response body, returning None if it is not exactly one JSON object.

    ``window`` does not affect the parsed values. For duplicate keys, the last occurrence is used.
    Nesting too deep for Python's parser raises an error, so it is not mistaken for malformed JSON.
    """
    feature_count, truncated, batches = None, False, ()
    try:
        for member_idx, (name, value) in enumerate(_iter_members(body, window)):
            if name == "exceededTransferLimit":
                truncated = value is True
            elif name == "features":
                feature_count, batches = None, ()
                if isinstance(value, list):
                    feature_count, batches = len(value), [value]
                elif isinstance(value, Iterator):
                    feature_count, batches = sum(
                        map(len, value)
                    ), _reparse_member_batches(body, window, member_idx)
    except ValueError:
        return None
    return ParsedResponse(
        feature_count,
        truncated,
        (list(map(_get_attributes, batch)) for batch in batches),
    )


def response_struct_type(attributes: Sequence[str] = ()) -> pa.StructType:
    """Build the Arrow struct type for a response's feature count and truncation flag.

    If ``attributes`` is given, also include a batch of ``features`` and its offset, ``skipped``.
    """
    fields = {"feature_count": pa.int32(), "truncated": pa.bool_()}
    if attributes:
        fields["skipped"] = pa.int32()
        fields["features"] = pa.list_(pa.struct(dict.fromkeys(attributes, pa.string())))
    return pa.struct(fields)


def iter_response_batches(
    response: ParsedResponse | None, struct_type: pa.StructType
) -> Iterator[pa.Array]:
    """Yield a single-element ``response_struct_type`` array for each batch of features.

    Yields exactly one array if the response has no features or ``struct_type`` omits them.
    """
    if response is None:
        yield pa.nulls(1, struct_type)
        return
    metadata = {
        "feature_count": response.feature_count,
        "truncated": response.truncated,
        "skipped": 0,
    }
    has_features = response.feature_count and "features" in struct_type.names
    for features in response.batches if has_features else [[]]:
        try:
            array = pa.array([{**metadata, "features": features}], struct_type)
        except (pa.ArrowTypeError, UnicodeEncodeError):
            stringified = [
                {name: _to_json_text(value) for name, value in attributes.items()}
                for attributes in features
            ]
            array = pa.array([{**metadata, "features": stringified}], struct_type)
        yield array
        metadata["skipped"] += len(features)


class _JsonCursor:
    """A streaming cursor over a JSON document that decodes one window at a time."""

    def __init__(self, body: bytes | pa.Buffer, window: int) -> None:
        self._unread = memoryview(body)
        self._window = window
        self._utf8 = codecs.getincrementaldecoder("utf-8")("replace")
        self._text, self._at = "", 0

    def peek(self) -> str:
        """Return the next non-whitespace character without consuming it, or "" at end of input."""
        while True:
            self._at = _WHITESPACE_PATTERN.match(self._text, self._at).end()
            if self._at < len(self._text) or not self._unread:
                return self._text[self._at : self._at + 1]
            self._advance()

    def take(self, *expected_tokens: str) -> str:
        """Consume and return the next character, which must be one of ``expected_tokens``."""
        if (token := self.peek()) not in expected_tokens:
            raise ValueError(f"expected one of {expected_tokens}")
        self._at += 1
        return token

    def value(self) -> object:
        """Parse and return the next complete JSON value."""
        self.peek()
        while self._unread:
            try:
                value, end = _DECODER.raw_decode(self._text, self._at)
            except json.JSONDecodeError:
                end = len(self._text)
            # A number at the window boundary may be incomplete, e.g. the "1" of "1e+5".
            if end + 2 < len(self._text):
                self._at = end
                return value
            self._advance()
        value, self._at = _DECODER.raw_decode(self._text, self._at)
        return value

    def entries(self, open_token: str, close_token: str) -> Iterator[None]:
        """Yield before each entry of an array or object. The caller must consume the entry."""
        self.take(open_token)
        token = self.take(close_token) if self.peek() == close_token else ","
        while token == ",":
            yield
            token = self.take(",", close_token)

    def batches(self) -> Iterator[list]:
        """Parse an array, yielding its elements in batches of roughly one window."""
        batch, remaining_bytes = [], len(self._unread)
        for _ in self.entries("[", "]"):
            batch.append(self.value())
            if len(self._unread) < remaining_bytes:
                yield batch
                batch, remaining_bytes = [], len(self._unread)
        if batch:
            yield batch

    def _advance(self) -> None:
        """Discard consumed text and decode the next chunk, doubling the buffer for large values."""
        chunk_size = max(self._window, len(self._text) - self._at)
        chunk, self._unread = self._unread[:chunk_size], self._unread[chunk_size:]
        self._text = self._text[self._at :] + self._utf8.decode(
            chunk, final=not self._unread
        )
        self._at = 0


def _iter_members(body: bytes | pa.Buffer, window: int) -> Iterator[tuple[str, object]]:
    """Yield a JSON object's key-value pairs. In large bodies, arrays are iterators of batches."""
    cursor = _JsonCursor(body, window)
    if len(body) <= window and cursor.peek() == "{":
        yield from cursor.value().items()
    else:
        for _ in cursor.entries("{", "}"):
            if cursor.peek() != '"':
                raise ValueError("expected a name")
            name = cursor.value()
            cursor.take(":")
            value = cursor.batches() if cursor.peek() == "[" else cursor.value()
            yield name, value
            if isinstance(value, Iterator):
                deque(value, maxlen=0)
    if cursor.peek():
        raise ValueError("there is text after the object")


def _reparse_member_batches(
    body: bytes | pa.Buffer, window: int, member_idx: int
) -> Iterator[list]:
    for _, batches in islice(_iter_members(body, window), member_idx, member_idx + 1):
        yield from batches


def _get_attributes(feature: object) -> dict:
    attributes = feature.get("attributes") if isinstance(feature, dict) else None
    return attributes if isinstance(attributes, dict) else {}


def _to_json_text(value: object) -> str | None:
    if isinstance(value, str):
        return value.encode(errors="replace").decode()
    return None if value is None else json.dumps(value)


def _normalize_decimal(number: str) -> str:
    mantissa, _, exponent = number.lower().partition("e")
    if len(exponent.lstrip("+-0")) > EXPONENT_DIGITS:
        return "0" if exponent.startswith("-") or not Decimal(mantissa) else number
    integer_part, _, fractional_part = f"{Decimal(number):zf}".partition(".")
    return f"{integer_part}.{fractional_part}".rstrip("0").rstrip(".")


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


_DECODER = json.JSONDecoder(
    parse_int=str, parse_float=_normalize_decimal, parse_constant=_reject_constant
)
