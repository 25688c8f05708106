"""Replace personal data (PII) with format-preserving pseudonyms.

Candidates are matched by regex and then validated. Each value is mapped by a keyed permutation to
a valid value of the same format: card numbers keep a correct check digit, and dates remain valid
dates. Equal values get equal pseudonyms across documents, regardless of punctuation, and distinct
values never collide. No lookup table is built, so no shuffle is needed.
"""

import re
import string
from collections.abc import Iterable, Iterator
from datetime import date

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from formcast.llm.feistel import Permutation
from formcast.llm.rows import with_struct_fields

_MIN_KEY_BYTES = 16
_MIN_IBAN_GROUPS = 4
_MONTHS = (
    """January February March April May June July August September October November
    December""".split()
)
_MONTH_NUMBERS = {
    name[:end]: i for end in (None, 3) for i, name in enumerate(_MONTHS, 1)
}
_MONTH = "|".join(_MONTH_NUMBERS)
_DAY = r"\d\d?(?:st|nd|rd|th)?"
_ORDINAL_SUFFIXES = {1: "st", 2: "nd", 3: "rd", 21: "st", 22: "nd", 23: "rd", 31: "st"}
_DATE_ORDINALS = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())
# Valid area, group and serial numbers for US social security numbers.
_SSN_PARTS = (
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10_000),
)
# Valid IPv4 octet values, keyed by digit count.
_OCTET_RANGES = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
_ALPHABETS = string.digits, string.ascii_lowercase, string.ascii_uppercase
_ALPHABET_BY_CHAR = {char: alphabet for alphabet in _ALPHABETS for char in alphabet}
# Patterns for each PII type. Numbers must not be part of a longer word or dotted number.
_EMAIL_PATTERN = r"(?<![\w.%+-])[\w.%+-]{1,64}@(?:[\w-]{1,63}\.){1,8}[^\W\d_]{2,63}"
_NUMBER_PATTERNS = {
    "iban": r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){3,7}(?: [A-Z\d]{1,3})?)",
    "card": r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}",
    "ssn": r"\d{3}-\d\d-\d{4}",
    "ipv4": r"\d{1,3}(?:\.\d{1,3}){3}",
    "phone": (
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?\d{3}[ .-]|\d{3}[ .-]\d{3}[.-])\d{4}"
        r"|\+[1-9]\d{0,2}(?:[ -]?\(\d{1,4}\))?(?:[ -]?\d){6,11}"
    ),
    "date": (
        r"\d{4}[-/]\d\d[-/]\d\d|\d\d?/\d\d?/\d{4}|\d\d?-\d\d?-\d{4}|\d\d?\.\d\d?\.\d{4}"
        rf"|(?:{_MONTH})\.? {_DAY},? \d{{4}}|{_DAY} (?:{_MONTH})[.,]? \d{{4}}"
        rf"|\d\d?-(?:{_MONTH})-\d{{4}}"
    ),
}
_ANY_NUMBER_PATTERN = "|".join(
    f"(?P<{kind}>{pattern})" for kind, pattern in _NUMBER_PATTERNS.items()
)
_CANDIDATE_PATTERN = re.compile(
    rf"(?P<email>{_EMAIL_PATTERN})|(?a:(?<!\w)(?<!\d\.)(?:{_ANY_NUMBER_PATTERN})(?:(?=T\d\d:)|(?!\w|\.\d)))"
)
_RESULT_SCHEMA = "text STRING, n_replaced LONG, spans ARRAY<STRUCT<kind: STRING, start: INT, end: INT>>"


def pseudonymise(docs: DataFrame, key: bytes, reverse: bool = False) -> DataFrame:
    """Replace PII in ``text``, and add ``n_replaced`` and the ``spans`` of the pseudonyms.

    Supports payment cards (Luhn-validated), IBANs (validated by check digits), US social security
    numbers, IPv4 addresses, phone numbers, dates from 1900 to 2099, and the ASCII letters and
    digits in the local part of an email address. Candidates that fail validation are left
    unchanged. Spans are zero-based, end-exclusive code point offsets.

    Anyone with ``key`` can restore the values with ``reverse``. A card or IBAN next to other digit
    groups may, by chance, pass validation together with them; in that case, restore it by its span.

    Null and empty texts are returned unchanged, with no spans. Each row is processed independently
    and in full.
    """
    if len(key) < _MIN_KEY_BYTES:
        raise ValueError(f"The key must have at least {_MIN_KEY_BYTES} bytes.")
    permutation = Permutation(key, reverse)
    schema = StructType.fromDDL(_RESULT_SCHEMA)

    @F.arrow_udf(schema)
    def pseudonymise_batch(texts: pa.Array) -> pa.Array:
        candidate_mask = pc.match_substring_regex(texts, "[0-9@]").to_pylist()
        results = (
            (
                pseudonymise_text(text.as_py(), permutation)
                if may_have_pii
                else (text.as_py(), [])
            )
            for text, may_have_pii in zip(texts, candidate_mask)
        )
        return pa.array(
            [(text, len(spans), spans) for text, spans in results],
            to_arrow_type(schema),
        )

    return with_struct_fields(docs, pseudonymise_batch("text"))


def derive_corpus_key(docs: DataFrame) -> bytes:
    """Derive a key that requires all original texts to compute and is independent of row order."""
    digest = F.sha2("text", 256)
    chunks = (F.conv(F.substring(digest, pos, 15), 16, 10) for pos in range(1, 61, 15))
    sums = docs.agg(*(F.sum(chunk.cast("decimal(28)")) for chunk in chunks)).first()
    return b"".join(int(total or 0).to_bytes(16) for total in sums)


def pseudonymise_text(
    text: str, permutation: Permutation
) -> tuple[str, list[tuple[str, int, int]]]:
    """Return the pseudonymised text and the ``(kind, start, end)`` span of each replacement."""
    segments = []
    spans = []
    input_pos = 0
    output_pos = 0
    for kind, match_start, value, pseudonym in _find_replacements(text, permutation):
        start = output_pos + match_start - input_pos
        segments += text[input_pos:match_start], pseudonym
        input_pos = match_start + len(value)
        output_pos = start + len(pseudonym)
        spans.append((kind, start, output_pos))
    return "".join([*segments, text[input_pos:]]), spans


def _find_replacements(
    text: str, permutation: Permutation
) -> Iterator[tuple[str, int, str, str]]:
    """Yield ``(kind, start, value, pseudonym)`` for each valid match.

    The search resumes inside an invalid candidate, e.g. to find a card number preceded by a year.
    """
    pos = 0
    while match := _CANDIDATE_PATTERN.search(text, pos):
        kind, pos = match.lastgroup, match.start() + 1
        for value in _iter_candidate_variants(kind, match.group()):
            if pseudonym := _PSEUDONYMISERS[kind](value, permutation):
                yield kind, match.start(), value, pseudonym
                pos = match.start() + len(value)
                break


def _iter_candidate_variants(kind: str, candidate: str) -> Iterator[str]:
    """Yield the candidate, then shorter prefixes for IBANs, which vary in length and can overmatch."""
    yield candidate
    while kind == "iban" and candidate.count(" ") >= _MIN_IBAN_GROUPS:
        candidate = candidate.rpartition(" ")[0]
        yield candidate


def _pseudonymise_card(value: str, permutation: Permutation) -> str | None:
    """Pseudonymise a card number, preserving its first digit (the major industry identifier)."""
    digits = _extract_alphanumerics(value)
    if _luhn_check_digit(digits[:-1]) != digits[-1]:
        return None
    payload = digits[0] + _permute_symbols(
        f"card {digits[0]}", digits[1:-1], permutation
    )
    return _restore_punctuation(value, payload + _luhn_check_digit(payload))


def _pseudonymise_iban(value: str, permutation: Permutation) -> str | None:
    country = value[:2]
    check_digits = value[2:4]
    account = _extract_alphanumerics(value[4:])
    if _iban_check_digits(country, account) != check_digits:
        return None
    account = _permute_symbols(f"iban {country}", account, permutation)
    return _restore_punctuation(
        value, country + _iban_check_digits(country, account) + account
    )


def _pseudonymise_ssn(value: str, permutation: Permutation) -> str | None:
    parts = [int(part) for part in value.split("-")]
    if not all(part in allowed for part, allowed in zip(parts, _SSN_PARTS)):
        return None
    return "{:03}-{:02}-{:04}".format(*permutation.symbols("ssn", parts, _SSN_PARTS))


def _pseudonymise_ipv4(value: str, permutation: Permutation) -> str | None:
    octets, ranges = zip(
        *((int(octet), _OCTET_RANGES[len(octet)]) for octet in value.split("."))
    )
    if not all(octet in allowed for octet, allowed in zip(octets, ranges)):
        return None
    return ".".join(map(str, permutation.symbols("ipv4", octets, ranges)))


def _pseudonymise_phone(value: str, permutation: Permutation) -> str | None:
    """Pseudonymise a phone number, preserving the start of its country code (+1 if absent)."""
    digits = _extract_alphanumerics(value)
    if not 8 <= len(digits) <= 15:
        return None
    country = digits[: 1 if digits[0] in "17" else 2] if value.startswith("+") else ""
    national = _permute_symbols(
        f"phone {country or 1}", digits[len(country) :], permutation
    )
    return _restore_punctuation(value, country + national)


def _pseudonymise_email(value: str, permutation: Permutation) -> str | None:
    local_part, _, domain = value.partition("@")
    if not (symbols := _extract_alphanumerics(local_part)):
        return None
    return f"{_restore_punctuation(local_part, _permute_symbols(f'email {domain.lower()}', symbols, permutation))}@{domain}"


def _pseudonymise_date(value: str, permutation: Permutation) -> str | None:
    """Pseudonymise a date, preserving its format.

    Numeric dates that end in the year are parsed month-first where possible if separated by slashes
    or dashes, and day-first if separated by dots.
    """
    parts = re.findall(r"\w+", value)
    is_numeric = all(map(str.isdigit, parts))
    prefer_month_first = is_numeric and "." not in value
    force_day_first = prefer_month_first and 12 < int(parts[0]) <= 31
    if len(parts[0]) == 4 and parts[0].isdigit():
        fields = "year", "month", "day"
    elif parts[0] in _MONTH_NUMBERS or (prefer_month_first and not force_day_first):
        fields = "month", "day", "year"
    else:
        fields = "day", "month", "year"
    numbers = (
        _MONTH_NUMBERS.get(part) or int(part.rstrip(string.ascii_letters))
        for part in parts
    )
    try:
        dt = date(**dict(zip(fields, numbers)))
    except ValueError:
        return None
    if dt.toordinal() not in _DATE_ORDINALS:
        return None
    while True:
        dt = date.fromordinal(
            *permutation.symbols("date", [dt.toordinal()], [_DATE_ORDINALS])
        )
        # If the input could only be parsed day-first, the same must hold for its pseudonym.
        if dt.day > 12 or not force_day_first:
            break
    is_zero_padded = any(part.startswith("0") for part in parts)
    width = (
        2 if is_zero_padded or (" " not in value and min(map(len, parts)) > 1) else 1
    )
    formatted = (
        _format_date_part(part, getattr(dt, field), width)
        for field, part in zip(fields, parts)
    )
    return re.sub(r"\w+", lambda _: next(formatted), value)


def _format_date_part(template: str, number: int, width: int) -> str:
    """Format a day, month or year in the same style as ``template``."""
    if template in _MONTH_NUMBERS:
        return _MONTHS[number - 1][: None if template in _MONTHS else 3]
    if template.isdigit():
        return f"{number:0{width}}"
    return f"{number}{_ORDINAL_SUFFIXES.get(number, 'th')}"


_PSEUDONYMISERS = {
    "email": _pseudonymise_email,
    "iban": _pseudonymise_iban,
    "card": _pseudonymise_card,
    "ssn": _pseudonymise_ssn,
    "ipv4": _pseudonymise_ipv4,
    "phone": _pseudonymise_phone,
    "date": _pseudonymise_date,
}


def _extract_alphanumerics(value: str) -> str:
    return "".join(char for char in value if char in _ALPHABET_BY_CHAR)


def _permute_symbols(tweak: str, symbols: str, permutation: Permutation) -> str:
    return "".join(
        permutation.symbols(
            tweak, symbols, [_ALPHABET_BY_CHAR[char] for char in symbols]
        )
    )


def _restore_punctuation(original: str, symbols: Iterable[str]) -> str:
    """Format ``symbols`` with the punctuation of ``original``."""
    symbols = iter(symbols)
    return "".join(
        next(symbols) if char in _ALPHABET_BY_CHAR else char for char in original
    )


def _luhn_check_digit(payload: str) -> str:
    weighted = (int(digit) * (2 - i % 2) for i, digit in enumerate(reversed(payload)))
    return str(-sum(sum(divmod(product, 10)) for product in weighted) % 10)


def _iban_check_digits(country: str, account: str) -> str:
    number = "".join(str(int(char, 36)) for char in f"{account}{country}00")
    return f"{98 - int(number) % 97:02}"
