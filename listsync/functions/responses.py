"""Reading the mailing-list service's responses."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def is_success(status) -> Column:
    """A response succeeded when its status is 200 to 299 inclusive; status 0
    (no response), 1xx, 3xx and above fail."""
    s = F.col(status) if isinstance(status, str) else status
    return s.between(200, 299)


def json_body(body) -> Column:
    """A body as a variant when the whole of it is one JSON value, else null."""
    b = F.col(body) if isinstance(body, str) else body
    # As the only element of an array, text after the JSON value is an error
    # or a second element.
    parsed = F.try_parse_json(F.concat(F.lit("["), b, F.lit("]")))
    return F.when(F.try_variant_get(parsed, "$[1]", "variant").isNull(), F.try_variant_get(parsed, "$[0]", "variant"))


ERROR_BODY = "array<struct<error:struct<message:string>>>"


def error_message(body) -> Column:
    """The error text of a failed response: the value at ``error.message`` of
    a JSON body when it is present and not null (as text), else the raw body,
    verbatim, which may be broken JSON, plain text, HTML or blank; null for a
    null body. A body that repeats a key is still JSON."""
    b = F.col(body) if isinstance(body, str) else body
    # Two arrays, with and without another element: text after the JSON value
    # breaks them or changes their sizes.
    parsed = F.from_json(F.concat(F.lit("["), b, F.lit("]")), ERROR_BODY, {"allowSingleQuotes": "false"})
    whole = (F.size(parsed) == 1) & (F.json_array_length(F.concat(F.lit("["), b, F.lit(",{}]"))) == 2)
    return F.coalesce(F.when(whole, F.get(parsed, F.lit(0))["error"]["message"]), b)
