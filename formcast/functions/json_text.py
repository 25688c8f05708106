"""Strict JSON parsing.

``from_json`` stops after the first value and ignores trailing content. To detect this, the text is
wrapped in an envelope that only has the expected structure if the text is exactly one JSON value.
A random sentinel key prevents the input from closing the envelope early and spoofing the rest.
"""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

_SENTINEL = f"seal_{uuid.uuid4().hex}"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def parse_strictly(text: Column, schema: str) -> Column:
    """Parse ``text`` into a one-element array, empty on malformed JSON or a schema mismatch."""
    envelope = F.from_json(
        F.concat(
            F.lit(f'{{"{_SENTINEL}":{{"content":['),
            text,
            F.lit(f'],"{_SENTINEL}":[]}}}}'),
        ),
        f"{_SENTINEL} MAP<STRING, ARRAY<{schema}>>, corrupt STRING",
        _STRICT_JSON_OPTIONS,
    )

    def extract_content(parsed: Column) -> Column:
        fields = parsed[_SENTINEL]
        is_valid = parsed["corrupt"].isNull() & (
            F.map_keys(fields) == F.lit(["content", _SENTINEL])
        )
        is_single_value = F.array_size(fields["content"]) == 1
        return F.when(is_valid & is_single_value, fields["content"]).otherwise(
            F.array()
        )

    # Bind the envelope to a lambda variable so it is only parsed once.
    return F.transform(F.array(envelope), extract_content)[0]


def is_well_formed(text: Column) -> Column:
    """Return whether ``text`` is exactly one JSON value of any type."""
    return F.array_size(parse_strictly(text, "STRING")) == 1
