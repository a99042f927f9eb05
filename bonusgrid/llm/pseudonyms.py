"""Format-preserving pseudonymisation of PII, using only Spark SQL functions.

A value that passes its format's validation is parsed into a list of mixed-radix numerals. A keyed
Feistel network permutes the space of such lists, and the result is rendered in the original layout
with recomputed check digits. A pseudonym is therefore a valid value of the same kind, equal values
get equal pseudonyms across documents, and no mapping table is stored.
"""

import hashlib
import warnings
from collections.abc import Callable
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    call_function,
    char,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    datediff,
    floor,
    forall,
    format_string,
    get,
    least,
    length,
    lit,
    overlay,
    pmod,
    position,
    regexp_extract_all,
    regexp_replace,
    replace,
    right,
    sequence,
    sha2,
    split,
    struct,
    substr,
    substring_index,
    transform,
    try_to_date,
    when,
    zip_with,
)

from bonusgrid.llm.columns import bind, case_when, with_fields

SECRET_CONFIG_KEY = "spark.bonusgrid.pseudonyms.secret"
INSECURE_DEFAULT_SECRET = "public, for trials only"
FEISTEL_ROUNDS = 10
# The date range covers the 73,049 days from 1900 to 2099, factored into two radices.
FIRST_DAY = date(1900, 1, 1)
DAY_RADICES = (17, 4297)


class PiiFormat(NamedTuple):
    """A text format for one kind of PII.

    `read` parses a value into numerals and their radices, or returns null if it is invalid. `write`
    takes the original value and the permuted numerals and returns the pseudonym.
    """

    kind: str
    pattern: str
    read: Callable[[Column], Column]
    write: Callable[[Column, Column], Column]


def pseudonymise(docs: DataFrame, secret: str) -> DataFrame:
    """Pseudonymise the PII in `text` and add a `kinds` column with one entry per replaced value.

    Supports card numbers (Luhn), IBANs (mod 97), US social security numbers, phone numbers, IPv4
    addresses, calendar dates from 1900 to 2099 and the local part of email addresses. Values that
    fail validation are left unchanged. The permutation may map a value to itself by chance. Check
    digits are used to separate a space-delimited card number or IBAN from an adjacent number.

    Null or empty text is returned unchanged with empty `kinds`. Each row is processed whole and
    independently, so ids may be null or duplicated. An existing `kinds` column is overwritten; all
    other columns pass through. Empty input produces empty output. A key derived from `secret`
    appears in the query plan, so restrict access to plans and event logs.
    """
    return _replace_pii(docs, secret, direction=1)


def depseudonymise(docs: DataFrame, secret: str) -> DataFrame:
    """Reverse `pseudonymise`.

    Ambiguous pseudonyms are restored incorrectly: a day-first date that also parses as month-first,
    or a card number or IBAN that also happens to pass its checksum with an adjacent number.
    """
    return _replace_pii(docs, secret, direction=-1)


def get_session_secret(spark: SparkSession) -> str:
    """Return the secret from the session config, or warn and fall back to an insecure default."""
    secret = spark.conf.get(SECRET_CONFIG_KEY, None)
    if not secret:
        warnings.warn(
            f"{SECRET_CONFIG_KEY} is not set: pseudonyms protect nothing", stacklevel=2
        )
    return secret or INSECURE_DEFAULT_SECRET


def feistel_permute(pairs: Column, tweak: Column, direction: int = 1) -> Column:
    """Apply a Feistel permutation to an array of (`numeral`, `radix`) pairs; direction -1 inverts it.

    The even and odd positions form the two halves. Each round adds a keyed hash of one half to
    every numeral of the other, modulo its radix.
    """

    def apply_round(numerals: Column, round_index: Column) -> Column:
        fixed_half = F.filter(numerals, lambda _, index: index % 2 != round_index % 2)
        seed = concat_ws(
            "|",
            tweak,
            round_index,
            pairs.radix.cast("string"),
            fixed_half.cast("string"),
        )

        def shift_numeral(digest: Column, numeral: Column, index: Column) -> Column:
            hashed = sha2(concat_ws("|", digest, index), 256)
            offset = conv(hashed.substr(1, 15), 16, 10).cast("long")
            shifted = pmod(numeral + direction * offset, pairs[index].radix)
            return when(index % 2 == round_index % 2, shifted).otherwise(numeral)

        return bind(
            sha2(seed, 256),
            lambda digest: transform(
                numerals, lambda n, index: shift_numeral(digest, n, index)
            ),
        )

    return aggregate(
        lit(list(range(FEISTEL_ROUNDS))[::direction]), pairs.numeral, apply_round
    )


def _replace_pii(docs: DataFrame, secret: str, direction: int) -> DataFrame:
    if not secret:
        raise ValueError("pseudonyms need a secret")
    key = hashlib.sha256(secret.encode()).hexdigest()
    # Don't match inside a longer word or a longer dotted number.
    alternatives = "|".join(fmt.pattern for fmt in FORMATS)
    pii_pattern = rf"(?<!\w)(?<!\d\.)(?:{alternatives})(?!(?!T\d\d:)\w|\.\d)"
    text = col("text")

    def build_result(replacements: Column) -> Column:
        replaced = _interleave(split(text, pii_pattern), replacements.text)
        return struct(
            when(F.size(replacements) > 0, replaced).otherwise(text).alias("text"),
            array_compact(replacements.kind).alias("kinds"),
        )

    matches = regexp_extract_all(text, lit(pii_pattern), 0)
    rewritten = bind(
        transform(matches, lambda value: _replace(value, key, direction)), build_result
    )
    unchanged = struct(text.alias("text"), array().cast("array<string>").alias("kinds"))
    return with_fields(docs, when(text.rlike(r"[\d@]"), rewritten).otherwise(unchanged))


def _replace(value: Column, key: str, direction: int) -> Column:
    """Return the replacement `text` for a matched value, and its `kind` if the value is valid."""
    parse_cases = [
        (
            value.rlike(f"^(?:{fmt.pattern})$"),
            struct(
                lit(format_index).alias("format"),
                lit(fmt.kind).alias("kind"),
                fmt.read(value).alias("places"),
            ),
        )
        for format_index, fmt in enumerate(FORMATS)
    ]

    def build_replacement(parsed: Column) -> Column:
        def write(numerals: Column) -> Column:
            return case_when(
                [
                    (parsed.format == n, fmt.write(value, numerals))
                    for n, fmt in enumerate(FORMATS)
                ]
            )

        permuted = feistel_permute(
            parsed.places, concat_ws("|", lit(key), parsed.kind), direction
        )
        is_valid = parsed.places.isNotNull()
        return struct(
            when(is_valid, bind(permuted, write)).otherwise(value).alias("text"),
            when(is_valid, parsed.kind).alias("kind"),
        )

    return bind(case_when(parse_cases), build_replacement)


def _numeral_struct(numeral: Column, radix: Column | int) -> Column:
    return struct(
        numeral.cast("long").alias("numeral"), lit(radix).cast("long").alias("radix")
    )


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, r"\D", "")


def _split_characters(text: Column) -> Column:
    return regexp_extract_all(text, lit("."), 0)


def _to_decimal_numerals(digits: Column) -> Column:
    return transform(
        _split_characters(digits), lambda digit: _numeral_struct(digit, 10)
    )


def _numerals_to_string(numerals: Column) -> Column:
    return array_join(numerals.cast("array<string>"), "")


def _interleave(segments: Column, replacements: Column) -> Column:
    return array_join(
        zip_with(
            segments, replacements, lambda segment, new: concat_ws("", segment, new)
        ),
        "",
    )


def _replace_digits(value: Column, digits: Column) -> Column:
    """Replace each digit in `value` with the corresponding one from `digits`."""
    return _interleave(split(value, r"\d"), _split_characters(digits))


def _with_candidates(
    fmt: PiiFormat, get_candidates: Callable[[Column], Column]
) -> PiiFormat:
    """Wrap a format whose pattern may also capture adjacent text.

    `get_candidates` lists substrings of a match, and the first valid one is replaced.
    """

    def find_first_valid(match: Column) -> Column:
        return get(
            F.filter(
                get_candidates(match), lambda candidate: fmt.read(candidate).isNotNull()
            ),
            0,
        )

    def write(match: Column, numerals: Column) -> Column:
        def replace_candidate(candidate: Column) -> Column:
            return overlay(
                match, fmt.write(candidate, numerals), position(candidate, match)
            )

        return bind(find_first_valid(match), replace_candidate)

    return fmt._replace(
        read=lambda match: bind(find_first_valid(match), fmt.read), write=write
    )


def _card_candidates(match: Column) -> Column:
    """Return the first four and the last four digit groups.

    A leading "20" suggests a year and is not a card prefix, so in that case the last four go first.
    """
    first = match.substr(1, 19)
    last = match.substr(6, 19)
    return when(match.startswith("20"), array(last, first)).otherwise(
        array(first, last)
    )


def _iban_candidates(match: Column) -> Column:
    """Return the match's prefixes, from all groups down to four (the shortest IBAN)."""
    num_groups = F.size(split(match, " "))
    group_counts = sequence(num_groups, least(num_groups, lit(4)))
    return transform(
        group_counts, lambda n: call_function("substring_index", match, lit(" "), n)
    )


def _read_card(value: Column) -> Column:
    """Parse a card number, skipping the first digit (the network, preserved) and the check digit."""
    inner_digits = regexp_replace(_extract_digits(value), "^.|.$", "")
    return when(
        call_function("luhn_check", _extract_digits(value)),
        _to_decimal_numerals(inner_digits),
    )


def _write_card(value: Column, numerals: Column) -> Column:
    payload = concat(value.substr(1, 1), _numerals_to_string(numerals))
    candidates = transform(
        lit(list("0123456789")), lambda digit: concat(payload, digit)
    )
    return _replace_digits(
        value, F.filter(candidates, lambda card: call_function("luhn_check", card))[0]
    )


def _iban_remainder(iban: Column) -> Column:
    def update_remainder(remainder: Column, character: Column) -> Column:
        return (
            concat(remainder.cast("string"), conv(character, 36, 10)).cast("int") % 97
        )

    rotated = regexp_replace(replace(iban, lit(" ")), "^(.{4})(.*)$", "$2$1")
    return aggregate(_split_characters(rotated), lit(0), update_remainder)


def _read_iban(value: Column) -> Column:
    account = _extract_digits(substr(value, lit(5)))
    return when(
        (_iban_remainder(value) == 1) & (account != ""), _to_decimal_numerals(account)
    )


def _write_iban(value: Column, numerals: Column) -> Column:
    with_zero_checksum = _replace_digits(
        value, concat(lit("00"), _numerals_to_string(numerals))
    )
    return bind(
        with_zero_checksum,
        lambda iban: overlay(
            iban, format_string("%02d", 98 - _iban_remainder(iban)), 3
        ),
    )


def _read_social_security(value: Column) -> Column:
    """Parse an SSN. The area must be 001-899 except 666; the group and serial must be nonzero."""
    area, group, serial = (split(value, "-")[index].cast("int") for index in range(3))
    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    area_rank = area - 1 - (area > 666).cast("int")
    pairs = array(
        _numeral_struct(area_rank, 898),
        _numeral_struct(group - 1, 99),
        _numeral_struct(serial - 1, 9999),
    )
    return when(is_valid, pairs)


def _write_social_security(_: Column, numerals: Column) -> Column:
    area = numerals[0] + 1 + (numerals[0] >= 665).cast("int")
    return format_string("%03d-%02d-%04d", area, numerals[1] + 1, numerals[2] + 1)


def _read_american_phone(value: Column) -> Column:
    """Parse a North American phone number. Area codes and exchanges range from 200 to 999."""
    number = right(_extract_digits(value), lit(10))
    area, exchange = (number.substr(start, 3).cast("int") - 200 for start in (1, 4))
    return array(
        _numeral_struct(area, 800),
        _numeral_struct(exchange, 800),
        _numeral_struct(number.substr(7, 4), 10_000),
    )


def _write_american_phone(value: Column, numerals: Column) -> Column:
    number = format_string(
        "1%d%d%04d", numerals[0] + 200, numerals[1] + 200, numerals[2]
    )
    return _replace_digits(value, right(number, length(_extract_digits(value))))


def _read_international_phone(value: Column) -> Column:
    """Parse an international number, skipping the first three digits to preserve the country code."""
    digits = _extract_digits(value)
    return when(
        length(digits).between(8, 15), _to_decimal_numerals(substr(digits, lit(4)))
    )


def _write_international_phone(value: Column, numerals: Column) -> Column:
    return _replace_digits(
        value,
        concat(_extract_digits(value).substr(1, 3), _numerals_to_string(numerals)),
    )


def _octet_range(octet: Column) -> tuple[Column, Column]:
    """Return the minimum and the count of octet values with the same number of digits."""
    return tuple(
        lit(table)[length(octet) - 1] for table in ([0, 10, 100], [10, 90, 156])
    )


def _read_ip_address(value: Column) -> Column:
    def parse_octet(octet: Column) -> Column:
        minimum, count = _octet_range(octet)
        return _numeral_struct(octet.cast("int") - minimum, count)

    pairs = transform(split(value, r"\."), parse_octet)
    return when(forall(pairs, lambda p: p.numeral.between(0, p.radix - 1)), pairs)


def _write_ip_address(value: Column, numerals: Column) -> Column:
    octets = zip_with(
        split(value, r"\."), numerals, lambda old, n: _octet_range(old)[0] + n
    )
    return array_join(octets.cast("array<string>"), ".")


def _alphabet_range(character: Column) -> tuple[Column, Column]:
    """Return the first code point and the size of a character's alphabet (size 1 for punctuation)."""
    ranges = [
        (character.between(a, z), ord(a), ord(z) - ord(a) + 1)
        for a, z in ("09", "az", "AZ")
    ]
    return (
        case_when([(in_range, code) for in_range, code, _ in ranges]).otherwise(
            F.ascii(character)
        ),
        case_when([(in_range, size) for in_range, _, size in ranges]).otherwise(1),
    )


def _local_part_characters(value: Column) -> Column:
    return _split_characters(substring_index(value, "@", 1))


def _read_email(value: Column) -> Column:
    def parse_character(character: Column) -> Column:
        first_code, size = _alphabet_range(character)
        return _numeral_struct(F.ascii(character) - first_code, size)

    return transform(_local_part_characters(value), parse_character)


def _write_email(value: Column, numerals: Column) -> Column:
    characters = zip_with(
        _local_part_characters(value),
        numerals,
        lambda old, n: char(_alphabet_range(old)[0] + n),
    )
    return concat_ws("@", array_join(characters, ""), substring_index(value, "@", -1))


def _date_format(pattern: str, date_format: str) -> PiiFormat:
    high_radix, low_radix = DAY_RADICES

    def read(value: Column) -> Column:
        days = datediff(try_to_date(value, date_format), lit(FIRST_DAY))
        pairs = array(
            _numeral_struct(floor(days / low_radix), high_radix),
            _numeral_struct(days % low_radix, low_radix),
        )
        return when(days.between(0, high_radix * low_radix - 1), pairs)

    def write(_: Column, numerals: Column) -> Column:
        days = (numerals[0] * low_radix + numerals[1]).cast("int")
        return F.date_format(date_add(lit(FIRST_DAY), days), date_format)

    return PiiFormat("date", pattern, read, write)


_MONTH = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"
_LAST_GROUP = r"(?![ -]\d{4}|-\d)"
# Match a space inside a value only if it isn't followed by a date or a social security number.
_INNER_SPACE = (
    rf" (?!\d{{4}}-\d\d-\d\d|\d\d/\d\d/|\d\d? {_MONTH} \d{{4}}|\d{{3}}-\d\d-\d{{4}})"
)
_NOT_CARD_LOOKAHEAD = rf"(?![2-6]\d{{3}}(?:[ -]\d{{4}}){{3}}{_LAST_GROUP})"

# Order matters: the first format whose pattern matches is used.
FORMATS = (
    PiiFormat(
        "email",
        r"\w[\w.%+-]{0,63}+@(?:[A-Za-z\d-]{1,63}\.){1,8}[A-Za-z]{2,24}",
        _read_email,
        _write_email,
    ),
    _with_candidates(
        PiiFormat(
            "iban",
            r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}"
            rf"|(?:{_INNER_SPACE}[A-Z\d]{{4}}){{2,7}}(?:{_INNER_SPACE}[A-Z\d]{{1,3}})?)",
            _read_iban,
            _write_iban,
        ),
        _iban_candidates,
    ),
    _with_candidates(
        PiiFormat(
            "card",
            r"[2-6]\d{3}[ -][2-6]\d{3}(?:[ -]\d{4}){3}" + _LAST_GROUP,
            _read_card,
            _write_card,
        ),
        _card_candidates,
    ),
    PiiFormat(
        "card",
        r"[2-6]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})",
        _read_card,
        _write_card,
    ),
    PiiFormat(
        "ssn", r"\d{3}-\d\d-\d{4}", _read_social_security, _write_social_security
    ),
    PiiFormat(
        "phone",
        r"(?:\+?1[ .-]?)?(?:\([2-9]\d\d\) ?|[2-9]\d\d[ .-])[2-9]\d\d[ .-]\d{4}"
        r"|\+1[2-9]\d\d[2-9]\d{6}",
        _read_american_phone,
        _write_american_phone,
    ),
    PiiFormat(
        "phone",
        r"\+[1-9]\d{0,2}(?: ?\(\d{1,4}\))?(?:[ .-]?\d){6}"
        rf"(?:(?:{_INNER_SPACE}{_NOT_CARD_LOOKAHEAD}|[.-])?\d){{0,6}}",
        _read_international_phone,
        _write_international_phone,
    ),
    PiiFormat("ipv4", r"\d{1,3}(?:\.\d{1,3}){3}", _read_ip_address, _write_ip_address),
    _date_format(r"\d{4}-\d\d-\d\d", "yyyy-MM-dd"),
    _date_format(r"\d\d\.\d\d\.\d{4}", "dd.MM.yyyy"),
    _date_format(r"(?:0\d|1[0-2])/\d\d/\d{4}", "MM/dd/yyyy"),
    _date_format(r"\d\d/\d\d/\d{4}", "dd/MM/yyyy"),
    _date_format(rf"{_MONTH} [1-9]\d?, \d{{4}}", "MMMM d, yyyy"),
    _date_format(rf"[1-9]\d? {_MONTH} \d{{4}}", "d MMMM yyyy"),
)
