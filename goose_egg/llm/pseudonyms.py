"""Format-preserving pseudonymization of PII, using keyed Feistel permutations in Spark SQL.

A value that passes its format's validation is ranked among all valid values of the same shape. A Feistel
network permutes the rank, and the original is replaced by the value with the new rank, keeping the
same separators. Pseudonyms are therefore valid, equal values stay equal across documents, and distinct
values stay distinct. No lookup table or shuffle is needed.

======  ===================================  =====================================================
Kind    Valid if                             Preserved
======  ===================================  =====================================================
email                                        the domain, and each character's script and class
card    it starts with 2 to 6; Luhn check    the first digit, which identifies the network
iban    its remainder modulo 97 is 1         the letters
ssn     area, group and serial are issuable
date    it is a real day from 1900 to 2099   the layout; see :func:`_group_days_by_format`
ipv4    it has four unpadded octets (0-255)
phone   it has 10 to 15 digits               the country code
======  ===================================  =====================================================

When two formats overlap, the earliest match wins, with ties broken by the order of this table.
Trailing digits do not prevent a match: an IBAN ends at its country's length, and a phone number ends at
the last complete group that fits.

Anyone with the key can reverse the pseudonymization. The key appears in the query plan, so treat plans
and event logs as secrets too.
"""

import string
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_join,
    array_position,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    decode,
    flatten,
    format_string,
    from_json,
    get,
    inline,
    instr,
    left,
    lit,
    lpad,
    map_from_arrays,
    overlay,
    pmod,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sequence,
    sha2,
    shiftright,
    size,
    split,
    struct,
    substr,
    substring,
    substring_index,
    to_json,
    transform,
    translate,
    unhex,
    when,
    zip_with,
)

from goose_egg.llm.expressions import let

_FEISTEL_ROUNDS = 10
# An account number has up to 30 digits, which overflows a long. Each half fits in one.
_RANK, _HALF = "decimal(38, 0)", "decimal(18, 0)"
_FIRST_YEAR, _YEARS, _LEAP_DAY = 1900, 200, 229
# Each character of an email's local part is permuted within its character class and block of 128 code points.
_CHARACTER_CLASSES = (r"\p{Ll}", r"\p{Lu}", r"\p{L}", r"\p{M}", r"\p{Nd}")
_ASCII_ALPHABETS = (string.ascii_lowercase, string.ascii_uppercase, string.digits)
# Country calling codes are prefix-free: those listed have one or two digits, and all others have three.
_COUNTRY_CODE_PATTERN = (
    r"^(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
)
# Country codes by IBAN length.
_IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB PL",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT SC",
}


@dataclass(frozen=True)
class _PiiFormat:
    """A PII format. ``rank`` returns a value's :func:`_rank_struct`, or null if invalid; ``spell`` unranks in the value's layout."""

    kind: str
    pattern: str
    rank: Callable[[Column], Column]
    spell: Callable[[Column, Column], Column]


def pseudonymize(docs: DataFrame, key: str, *, undo: bool = False) -> DataFrame:
    """Return each row's ``doc_id``, pseudonymized ``text``, and the kind and pseudonym of every value ``replaced``.

    With ``undo``, the same key restores the original text. Values that fail validation are left
    unchanged, and the first of any overlapping matches is used.
    Null and empty texts are returned unchanged, with no replacements. Texts of any length are
    searched in full. Duplicate rows and rows with a null id each produce an output row.
    Other columns are ignored regardless of their names, and empty input produces empty output.
    """
    if not key:
        raise ValueError("Pseudonyms need a key.")
    cipher = _FeistelCipher(key, -1 if undo else 1)
    text = col("text")

    def apply_replacements(replacements: Column) -> Column:
        segments = zip_with(
            split(text, _PII_PATTERN),
            replacements,
            lambda gap, match: concat_ws("", gap, match["pseudonym"]),
        )
        return struct(
            when(size(replacements) > 0, array_join(segments, ""))
            .otherwise(text)
            .alias("text"),
            F.filter(replacements, lambda match: match["kind"].isNotNull()).alias(
                "replaced"
            ),
        )

    matches = regexp_extract_all(
        when(text.rlike("[0-9@]"), text).otherwise(""), lit(_PII_PATTERN), 0
    )
    replacements = transform(matches, lambda value: _pseudonymize_value(value, cipher))
    return docs.select(
        "doc_id", inline(transform(array(replacements), apply_replacements))
    )


@dataclass(frozen=True)
class _FeistelCipher:
    """A Feistel network whose rounds alternately add a keyed hash of one half to the other. A ``direction`` of -1 decrypts."""

    key: str
    direction: int

    def permute_rank(self, rank_struct: Column, kind: Column) -> Column:
        """Permute the integers below ``rows * columns``, using the row and column indices as the two halves."""
        rank = rank_struct["rank"]
        rows = rank_struct["rows"]
        columns = rank_struct["columns"]

        def update_half(
            half: Column, modulus: Column, round_index: Column, other_half: Column
        ) -> Column:
            return pmod(
                half + self._offset(kind, rows, columns, round_index, other_half),
                modulus,
            )

        return self._run(
            array(_integer_divide(rank, columns), (rank % columns).cast("long")),
            lambda half, i, other_half: update_half(
                half, when(i % 2 == 0, rows).otherwise(columns), i, other_half
            ),
            lambda halves: halves[0].cast(_HALF) * columns.cast(_HALF) + halves[1],
        )

    def permute_name(self, name: Column) -> Column:
        """Permute a string, keeping each character in its alphabet and splitting at the midpoint to form the two halves."""

        def update_half(
            half: Column, round_index: Column, other_half: Column
        ) -> Column:
            def rotate_char(char: Column, position: Column) -> Column:
                offset = self._offset(
                    F.length(name), round_index, position, to_json(other_half["at"])
                )
                return _alphabet_position(
                    char["alphabet"],
                    pmod(char["at"] + offset, F.length(char["alphabet"])),
                )

            return transform(half, rotate_char)

        def permute_chars(chars: Column) -> Column:
            midpoint = _integer_divide(size(chars), 2).cast("int")
            halves = array(
                F.slice(chars, 1, midpoint), F.slice(chars, midpoint + 1, size(chars))
            )
            return self._run(
                halves,
                update_half,
                lambda final_halves: _concat_array(
                    transform(flatten(final_halves), decode_char)
                ),
            )

        def encode_char(char: Column) -> Column:
            return let(
                _alphabet_for_char(char),
                lambda alphabet: _alphabet_position(
                    alphabet, instr(alphabet, char) - 1
                ),
            )

        def decode_char(char: Column) -> Column:
            return substr(char["alphabet"], char["at"] + 1, lit(1))

        return let(transform(split(name, ""), encode_char), permute_chars)

    def _run(
        self,
        halves: Column,
        update_half: Callable[..., Column],
        finish: Callable[[Column], Column],
    ) -> Column:
        def apply_round(pair: Column, round_index: Column) -> Column:
            side = round_index % 2
            return let(
                update_half(get(pair, side), round_index, get(pair, 1 - side)),
                lambda new_half: when(side == 0, array(new_half, pair[1])).otherwise(
                    array(pair[0], new_half)
                ),
            )

        return aggregate(
            lit(list(range(_FEISTEL_ROUNDS))[:: self.direction]),
            halves,
            apply_round,
            finish,
        )

    def _offset(self, *inputs: Column) -> Column:
        """Return the first 60 bits of the SHA-256 of the key and ``inputs``, negated when decrypting."""
        digest = sha2(
            concat_ws("|", lit(self.key), *(part.cast("string") for part in inputs)),
            256,
        )
        return conv(substring(digest, 1, 15), 16, 10).cast("long") * self.direction


def _pseudonymize_value(value: Column, cipher: _FeistelCipher) -> Column:
    """Return the ``kind`` and ``pseudonym`` of a matched value, or a null kind and the original value if it is invalid."""

    def build_result(kind: Column, pseudonym: Column) -> Column:
        return struct(kind.cast("string").alias("kind"), pseudonym.alias("pseudonym"))

    def pseudonymize_numeric(format_index: Column) -> Column:
        def dispatch_by_format(build_expr: Callable[[_PiiFormat], Column]) -> Column:
            return coalesce(
                *(
                    when(format_index == i, build_expr(fmt))
                    for i, fmt in enumerate(_PII_FORMATS)
                )
            )

        def permute_and_unrank(rank_struct: Column) -> Column:
            kind = dispatch_by_format(lambda fmt: lit(fmt.kind))
            pseudonym = let(
                cipher.permute_rank(rank_struct, kind),
                lambda new_rank: dispatch_by_format(
                    lambda fmt: fmt.spell(value, new_rank)
                ),
            )
            return when(
                rank_struct.isNotNull(), build_result(kind, pseudonym)
            ).otherwise(build_result(lit(None), value))

        return let(dispatch_by_format(lambda fmt: fmt.rank(value)), permute_and_unrank)

    local_part, domain = (substring_index(value, "@", side) for side in (1, -1))
    email_result = build_result(
        lit("email"), concat(cipher.permute_name(local_part), lit("@"), domain)
    )
    format_index = coalesce(
        *(
            when(value.rlike(f"^(?:{fmt.pattern})$"), i)
            for i, fmt in enumerate(_PII_FORMATS)
        )
    )
    return when(value.contains("@"), email_result).otherwise(
        let(format_index, pseudonymize_numeric)
    )


def _alphabet_position(alphabet: Column, index: Column) -> Column:
    return struct(alphabet.alias("alphabet"), index.cast("int").alias("at"))


def _alphabet_for_char(char: Column) -> Column:
    """Return the characters that can replace ``char``, in order. Punctuation maps only to itself."""

    def classify_char(candidate: Column) -> Column:
        return coalesce(
            *(
                when(candidate.rlike(pattern), i)
                for i, pattern in enumerate(_CHARACTER_CLASSES)
            )
        )

    block_start = F.ascii(char).bitwiseAND(-128)
    block = transform(
        sequence(block_start, block_start + 127),
        lambda code_point: decode(unhex(_zero_pad(F.hex(code_point), 8)), "UTF-32"),
    )
    same_class_chars = let(
        classify_char(char),
        lambda char_class: _concat_array(
            F.filter(block, lambda other: classify_char(other) == char_class)
        ),
    )
    ascii_cases = (
        when(lit(alphabet).contains(char), alphabet) for alphabet in _ASCII_ALPHABETS
    )
    return when(block_start > 0, same_class_chars).otherwise(
        coalesce(*ascii_cases, char)
    )


def _rank_struct(rank: Column, rows: Column | int, columns: Column | int) -> Column:
    """Build a struct holding a value's ``rank`` among the ``rows * columns`` values of the same shape."""
    sizes = lit(rows).cast("long").alias("rows"), lit(columns).cast("long").alias(
        "columns"
    )
    return struct(rank.cast(_RANK).alias("rank"), *sizes)


def _rank_digits(digits: Column) -> Column:
    half_length = _integer_divide(F.length(digits), 2)
    return _rank_struct(
        digits, F.pow(10, half_length), F.pow(10, F.length(digits) - half_length)
    )


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, r"\D", "")


def _replace_last_digits(value: Column, digits: Column) -> Column:
    """Replace the last digits of ``value`` with ``digits``, preserving all other characters."""
    old_digits = _extract_digits(value)
    new_digits = concat(
        left(old_digits, F.length(old_digits) - F.length(digits)), digits
    )
    return _concat_array(
        zip_with(
            split(value, r"\d"),
            split(new_digits, ""),
            lambda gap, digit: concat_ws("", gap, digit),
        )
    )


def _zero_pad(number: Column, width: Column | int) -> Column:
    return lpad(number.cast("string"), lit(width), lit("0"))


def _integer_divide(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))


def _concat_array(parts: Column) -> Column:
    return array_join(parts, "")


def _luhn_check_digit(digits: Column) -> Column:
    """Compute the Luhn check digit for ``digits``."""

    def weight_digit(digit: Column, position: Column) -> Column:
        return (
            when(position % 2 == 0, translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    total = aggregate(
        transform(split(reverse(digits), ""), weight_digit),
        lit(0),
        lambda acc, x: acc + x,
    )
    return pmod(-total, 10).cast("string")


def _rank_card(value: Column) -> Column:
    digits = _extract_digits(value)
    payload = left(digits, F.length(digits) - 1)
    return when(
        digits.rlike("^[2-6]") & digits.endswith(_luhn_check_digit(payload)),
        _rank_digits(substr(payload, lit(2))),
    )


def _unrank_card(value: Column, rank: Column) -> Column:
    payload = concat(
        substring(value, 1, 1), _zero_pad(rank, F.length(_extract_digits(value)) - 2)
    )
    return let(
        concat(payload, _luhn_check_digit(payload)),
        lambda digits: _replace_last_digits(value, digits),
    )


def _with_iban_check_digits(value: Column) -> Column:
    def accumulate_mod97(remainder: Column, char: Column) -> Column:
        return concat(remainder.cast("string"), conv(char, 36, 10)).cast("int") % 97

    rotated = concat(
        regexp_replace(substr(value, lit(5)), " ", ""),
        substring(value, 1, 2),
        lit("00"),
    )
    return overlay(
        value,
        _zero_pad(98 - aggregate(split(rotated, ""), lit(0), accumulate_mod97), 2),
        3,
    )


def _account_digits(iban: Column) -> Column:
    return _extract_digits(substr(iban, lit(5)))


def _rank_iban(value: Column) -> Column:
    account = _account_digits(value)
    return when(
        (account != "") & (_with_iban_check_digits(value) == value),
        _rank_digits(account),
    )


def _unrank_iban(value: Column, rank: Column) -> Column:
    return let(
        _replace_last_digits(value, _zero_pad(rank, F.length(_account_digits(value)))),
        _with_iban_check_digits,
    )


def _rank_ssn(value: Column) -> Column:
    area, group, serial = (split(value, "-")[i].cast("long") for i in range(3))
    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    area_index = area - 1 - (area > 666).cast("int")
    return when(
        is_valid,
        _rank_struct((area_index * 99 + group - 1) * 9999 + serial - 1, 898 * 99, 9999),
    )


def _unrank_ssn(_: Column, rank: Column) -> Column:
    area = _integer_divide(rank, 99 * 9999) + 1
    parts = (
        area + (area >= 666).cast("int"),
        _integer_divide(rank, 9999) % 99 + 1,
        rank.cast("long") % 9999 + 1,
    )
    return format_string("%03d-%02d-%04d", *parts)


def _rank_ipv4(value: Column) -> Column:
    address = aggregate(
        split(value, r"\."),
        lit(0).cast("long"),
        lambda acc, octet: acc * 256 + octet.cast("int"),
    )
    return let(
        address,
        lambda rank: when(
            _unrank_ipv4(value, rank) == value, _rank_struct(rank, 1 << 16, 1 << 16)
        ),
    )


def _unrank_ipv4(_: Column, rank: Column) -> Column:
    return format_string(
        "%d.%d.%d.%d",
        *(shiftright(rank.cast("long"), bits) % 256 for bits in (24, 16, 8, 0)),
    )


def _subscriber_digits(phone: Column) -> Column:
    return when(
        phone.startswith("+"),
        regexp_replace(_extract_digits(phone), _COUNTRY_CODE_PATTERN, ""),
    ).otherwise(_extract_digits(phone))


def _rank_phone(value: Column) -> Column:
    return _rank_digits(_subscriber_digits(value))


def _unrank_phone(value: Column, rank: Column) -> Column:
    return _replace_last_digits(
        value, _zero_pad(rank, F.length(_subscriber_digits(value)))
    )


def _group_days_by_format() -> list[list[int]]:
    """Return the days of the year, encoded as month * 100 + day, in the groups within which dates are permuted.

    Days are grouped by the number of digits in the month and in the day, and by whether the day could be read as a month.
    A pseudonym therefore fits any layout its original does, and parses the same way. The leap day has its own group.
    """
    groups = {}
    for day in (date(2001, 1, 1) + timedelta(offset) for offset in range(365)):
        groups.setdefault((day.month > 9, day.day > 9, day.day > 12), []).append(
            day.month * 100 + day.day
        )
    return [*groups.values(), [_LEAP_DAY]]


def _with_parsed_date(
    value: Column, callback: Callable[[Column, Column, Column, Column], Column]
) -> Column:
    """Call ``callback`` with a date's fields, the year, month and day positions, month * 100 + day, and its day group.

    Hyphenated dates are year-first and dotted dates day-first. Dates with slashes are month-first, unless the first field exceeds 12.
    """

    def resolve_field_order(fields: Column) -> Column:
        is_day_first = value.contains(".") | (fields[0].cast("int") > 12)
        field_order = when(value.contains("-"), lit([0, 1, 2])).when(
            is_day_first, lit([2, 1, 0])
        )
        return let(
            field_order.otherwise(lit([2, 0, 1])),
            lambda positions: resolve_day_group(fields, positions),
        )

    def resolve_day_group(fields: Column, positions: Column) -> Column:
        month_day = get(fields, positions[1]).cast("int") * 100 + get(
            fields, positions[2]
        ).cast("int")
        groups = from_json(lit(str(_group_days_by_format())), "array<array<int>>")
        matching_group = get(
            F.filter(groups, lambda group: array_contains(group, month_day)), 0
        )
        return let(
            matching_group, lambda group: callback(fields, positions, month_day, group)
        )

    return let(split(value, "[-/.]"), resolve_field_order)


def _rank_date(value: Column) -> Column:
    def compute_rank(
        fields: Column, positions: Column, month_day: Column, group: Column
    ) -> Column:
        year_offset = get(fields, positions[0]).cast("int") - _FIRST_YEAR
        regular_rank = _rank_struct(
            year_offset * size(group) + array_position(group, month_day) - 1,
            _YEARS,
            size(group),
        )
        leap_day_rank = when(
            (year_offset % 4 == 0) & (year_offset > 0),
            _rank_struct(_integer_divide(year_offset, 4) - 1, 7, 7),
        )
        is_valid = year_offset.between(0, _YEARS - 1) & group.isNotNull()
        return when(
            is_valid,
            when(month_day == _LEAP_DAY, leap_day_rank).otherwise(regular_rank),
        )

    return _with_parsed_date(value, compute_rank)


def _unrank_date(value: Column, rank: Column) -> Column:
    def format_date(
        fields: Column, positions: Column, old_month_day: Column, group: Column
    ) -> Column:
        int_rank = rank.cast("int")
        year_offset = when(old_month_day == _LEAP_DAY, 4 * int_rank + 4).otherwise(
            _integer_divide(int_rank, size(group))
        )
        month_day = get(group, int_rank % size(group))
        values_by_position = map_from_arrays(
            positions,
            array(
                _FIRST_YEAR + year_offset,
                _integer_divide(month_day, 100),
                month_day % 100,
            ),
        )
        padded_fields = transform(
            fields,
            lambda field, position: _zero_pad(
                values_by_position[position], F.length(field)
            ),
        )
        return let(
            _concat_array(padded_fields),
            lambda digits: _replace_last_digits(value, digits),
        )

    return _with_parsed_date(value, format_date)


def _build_iban_pattern() -> str:
    """Build a regex for IBANs, unspaced or in groups of four up to the country's length.

    For unlisted countries, groups after the bank code must be numeric.
    """
    country_patterns = [
        rf"(?:{countries.replace(' ', '|')})\d\d(?: [A-Z0-9]{{4}}){{{length // 4 - 1}}}"
        + (f" [A-Z0-9]{{{length % 4}}}" if length % 4 else "")
        for length, countries in _IBAN_LENGTHS.items()
    ]
    fallback_pattern = (
        r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}| [A-Z0-9]{4}(?: \d{4}){1,6}(?: \d{1,3})?)"
    )
    return rf"(?=[A-Z]{{2}}\d)(?:{'|'.join(country_patterns)}|{fallback_pattern})"


_CARD_PATTERN = (
    r"(?=[2-6])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5})"
)
_PHONE_PATTERN = r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+\d(?:[ .-]?\d){9,14}"
_PII_FORMATS = (
    _PiiFormat("card", _CARD_PATTERN, _rank_card, _unrank_card),
    _PiiFormat("iban", _build_iban_pattern(), _rank_iban, _unrank_iban),
    _PiiFormat("ssn", r"\d{3}-\d\d-\d{4}", _rank_ssn, _unrank_ssn),
    _PiiFormat(
        "date",
        r"\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4}|\d\d?\.\d\d?\.\d{4}",
        _rank_date,
        _unrank_date,
    ),
    _PiiFormat("ipv4", r"\d{1,3}(?:\.\d{1,3}){3}", _rank_ipv4, _unrank_ipv4),
    _PiiFormat("phone", _PHONE_PATTERN, _rank_phone, _unrank_phone),
)
_MAILBOX = r"[\p{L}\p{M}\d._%+-]"
_LABEL = r"[\p{L}\p{M}\d-]++"
_EMAIL_PATTERN = rf"(?<!{_MAILBOX}){_MAILBOX}{{1,64}}+@{_LABEL}(?:\.{_LABEL})++"
# A numeric match must not be part of a word or a longer number. A date may be followed by a time, and a card by a hyphen.
_NUMERIC_PII_PATTERN = (
    rf"(?=[\d+(A-Z])(?<![\p{{L}}\d_]|\d\.)(?:{_CARD_PATTERN}(?![\p{{L}}\d_]|\.\d)"
    rf"|(?<!\d-)(?:{'|'.join(fmt.pattern for fmt in _PII_FORMATS[1:])})(?=T\d|(?![\p{{L}}\d_]|[.-]\d)))"
)
_PII_PATTERN = f"{_EMAIL_PATTERN}|{_NUMERIC_PII_PATTERN}"
