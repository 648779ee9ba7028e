"""Replacing personal data by pseudonyms of the same format, with built-in functions only and no shuffle.

A value is validated and then permuted, under a key, among the valid values of its format. Equal values therefore
get equal pseudonyms in every document however they are punctuated, different ones stay different, and no table of
values is kept. Whoever holds the key can undo it. The key is part of the query plan, so protect event logs too.
"""

from collections.abc import Callable, Collection
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewmill.llm.feistel import FeistelCipher
from reviewmill.llm.frames import evaluate_once

# The days from 1900 to 2099 number exactly 17 * 4297.
_FIRST_DAY = date(1900, 1, 1)
_ERAS = 17
_ERA_DAYS = 4297


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _extract_numbers(value: Column) -> Column:
    return F.regexp_extract_all(value, F.lit("[0-9]+"), 0)


def _interleave(gaps: Column, fillings: Column) -> Column:
    """The first gap, the first filling, the second gap and so on; null if the fillings are."""
    return F.array_join(
        F.zip_with(gaps, fillings, lambda gap, filling: F.concat_ws("", gap, filling)),
        "",
    )


def _replace_alphanumerics(value: Column, characters: Column) -> Column:
    """The value with its digits and capitals replaced in turn, and its punctuation kept."""
    return _interleave(F.split(value, "[0-9A-Z]"), F.split(characters, ""))


def _replace_numbers(value: Column, numbers: Column) -> Column:
    """The value with its numbers replaced in turn, each padded with zeros to the width it had."""

    def padded(old: Column, new: Column) -> Column:
        return F.lpad(new, F.greatest(F.length(old), F.length(new)), "0")

    return _interleave(
        F.split(value, "[0-9]+"),
        F.zip_with(_extract_numbers(value), numbers.cast("array<string>"), padded),
    )


def _with_luhn_digit(body: Column) -> Column:
    def complete(digits: Column) -> Column:
        from_right = F.reverse(F.split(digits, "")).cast("array<int>")
        weighted = F.transform(
            from_right, lambda digit, position: digit * (2 - position % 2)
        )
        total = F.aggregate(
            weighted,
            F.lit(0),
            lambda so_far, term: so_far + term + (term > 9).cast("int"),
        )
        return F.concat(digits, F.pmod(-total, F.lit(10)).cast("string"))

    return evaluate_once(body, complete)


def _pseudonymize_card(value: Column, cipher: FeistelCipher) -> Column:
    def replace(digits: Column) -> Column:
        network = F.substring(digits, 1, 1)
        account = F.substring(digits, 2, F.length(digits) - 2)
        valid = network.between("2", "6") & (
            digits == _with_luhn_digit(F.concat(network, account))
        )
        other = cipher.permute_characters(account, F.concat(F.lit("card"), network))
        return F.when(
            valid,
            _replace_alphanumerics(value, _with_luhn_digit(F.concat(network, other))),
        )

    return evaluate_once(_extract_digits(value), replace)


def _with_iban_check_digits(country: Column, account: Column) -> Column:
    def append(remainder: Column, number: Column) -> Column:
        return (remainder * F.when(number > 9, 100).otherwise(10) + number) % 97

    def complete(letters: Column) -> Column:
        rotated = F.split(F.concat(letters, country, F.lit("00")), "")
        numbers = F.transform(
            rotated, lambda letter: F.conv(letter, 36, 10).cast("int")
        )
        return F.concat(
            country,
            F.format_string("%02d", 98 - F.aggregate(numbers, F.lit(0), append)),
            letters,
        )

    return evaluate_once(account, complete)


def _pseudonymize_iban(value: Column, cipher: FeistelCipher) -> Column:
    compact = F.replace(value, F.lit(" "))
    country = F.substring(compact, 1, 2)
    account = F.substring(compact, 5, 32)
    other = cipher.permute_characters(account, F.concat(F.lit("iban"), country))
    return F.when(
        compact == _with_iban_check_digits(country, account),
        _replace_alphanumerics(value, _with_iban_check_digits(country, other)),
    )


def _pseudonymize_ssn(value: Column, cipher: FeistelCipher) -> Column:
    area, group, serial = (
        _extract_numbers(value)[position].cast("long") for position in range(3)
    )
    # Area 666 is never issued, so the areas above it close ranks while they are permuted.
    fields = F.array(area - (area > 666).cast("long"), group, serial)
    permuted = cipher.permute(fields, F.lit([1, 1, 1]), F.lit([898, 99, 9999]), "ssn")
    other = F.transform(
        permuted,
        lambda number, position: number
        + ((position == 0) & (number >= 666)).cast("long"),
    )
    return F.when(area != 666, _replace_numbers(value, other))


def _pseudonymize_nanp_phone(value: Column, cipher: FeistelCipher) -> Column:
    digits = _extract_digits(value)
    country = F.left(digits, F.length(digits) - 10)
    national = F.right(digits, F.lit(10))

    # No area or exchange starts with 0 or 1. After +1 such numbers are taken too, and permuted among their like.
    def bound(unissued: int, issued: int, elsewhere: int) -> Column:
        def of_digit(digit: Column, place: Column) -> Column:
            return (
                F.when(~place.isin(0, 3), elsewhere)
                .when(digit < "2", unissued)
                .otherwise(issued)
            )

        return F.transform(F.split(national, ""), of_digit)

    other = cipher.permute(
        F.split(national, ""), bound(0, 2, 0), bound(1, 9, 9), "phone"
    )
    valid = value.startswith("+") | national.rlike("^[2-9]..[2-9]")
    return F.when(
        valid,
        _replace_alphanumerics(
            value, F.concat(country, F.array_join(other.cast("array<string>"), ""))
        ),
    )


def _pseudonymize_international_phone(value: Column, cipher: FeistelCipher) -> Column:
    digits = _extract_digits(value)
    zone = F.substring(digits, 1, 2)
    other = cipher.permute_characters(
        F.substring(digits, 3, 32), F.concat(F.lit("phone"), zone)
    )
    return _replace_alphanumerics(value, F.concat(zone, other))


def _pseudonymize_ip_address(value: Column, cipher: FeistelCipher) -> Column:
    def replace(octets: Column) -> Column:
        def by_width(one: int, two: int, three: int) -> Column:
            return F.transform(
                octets,
                lambda octet: F.when(octet < 10, one)
                .when(octet < 100, two)
                .otherwise(three),
            )

        return _replace_numbers(
            value,
            cipher.permute(octets, by_width(0, 10, 100), by_width(9, 99, 255), "ip"),
        )

    return evaluate_once(_extract_numbers(value).cast("array<long>"), replace)


def _pseudonymize_date(value: Column, cipher: FeistelCipher) -> Column:
    # Where year, month and day stand. Dots put the day first, slashes the month.
    places = F.when(value.rlike("^[0-9]{4}"), F.lit([0, 1, 2])).when(
        value.contains("."), F.lit([2, 1, 0])
    )
    places = places.otherwise(F.lit([2, 0, 1]))
    day = F.array_join(
        F.transform(places, lambda place: F.get(_extract_numbers(value), place)), "-"
    ).try_cast("date")
    fields = evaluate_once(
        F.datediff(day, F.lit(_FIRST_DAY)),
        lambda days: F.array(F.floor(days / _ERA_DAYS), days % _ERA_DAYS),
    )
    permuted = cipher.permute(
        fields, F.lit([0, 0]), F.lit([_ERAS - 1, _ERA_DAYS - 1]), "date"
    )

    def written(other: Column) -> Column:
        parts = F.map_from_arrays(
            places, F.array(F.year(other), F.month(other), F.day(other))
        )
        return F.when(
            other.isNotNull(),
            _replace_numbers(
                value, F.transform(F.lit([0, 1, 2]), lambda place: parts[place])
            ),
        )

    days_later = evaluate_once(permuted, lambda new: new[0] * _ERA_DAYS + new[1])
    return evaluate_once(F.date_add(F.lit(_FIRST_DAY), days_later.cast("int")), written)


def _pseudonymize_email(value: Column, cipher: FeistelCipher) -> Column:
    ending = F.substring_index(value, ".", -1)
    return F.concat(
        cipher.permute_characters(
            F.left(value, F.length(value) - F.length(ending)), "email"
        ),
        ending,
    )


class _PiiFormat(NamedTuple):
    kind: str
    pattern: str
    # Null for a value that has the shape but isn't valid.
    pseudonym: Callable[[Column, FeistelCipher], Column]


_NANP_PHONE_PATTERN = r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
_PHONE_DIGIT_PATTERN = r"(?:[ ()-]{0,2}\d)"

_EMAIL_FORMAT = _PiiFormat(
    "email",
    r"[\p{L}0-9][\p{L}0-9._%+-]{0,63}+@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}",
    _pseudonymize_email,
)
_NUMERIC_FORMATS = (
    _PiiFormat(
        "iban",
        r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)",
        _pseudonymize_iban,
    ),
    _PiiFormat(
        "card",
        r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}",
        _pseudonymize_card,
    ),
    _PiiFormat("ssn", r"\d{3}-\d\d-\d{4}", _pseudonymize_ssn),
    _PiiFormat(
        "phone",
        rf"{_NANP_PHONE_PATTERN}|\+1{_PHONE_DIGIT_PATTERN}{{10}}",
        _pseudonymize_nanp_phone,
    ),
    _PiiFormat(
        "phone",
        rf"\+[1-9]{_PHONE_DIGIT_PATTERN}{{7,14}}",
        _pseudonymize_international_phone,
    ),
    _PiiFormat("ip", r"\d{1,3}(?:\.\d{1,3}){3}", _pseudonymize_ip_address),
    _PiiFormat(
        "date",
        r"\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d|\d\d?\.\d\d?\.\d{4}|\d\d?/\d\d?/\d{4}",
        _pseudonymize_date,
    ),
)
PII_KINDS = tuple(
    dict.fromkeys(form.kind for form in (_EMAIL_FORMAT, *_NUMERIC_FORMATS))
)

# A value stands alone: not inside a word or a longer dotted number. The time of day may follow a date after a T.
_CANDIDATE_PATTERN = (
    rf"(?<![A-Za-z0-9])(?:{_EMAIL_FORMAT.pattern}|(?=[0-9+(]|[A-Z]{{2}}\d)(?<!\d\.)"
    rf"(?:{'|'.join(form.pattern for form in _NUMERIC_FORMATS)})(?:(?![A-Za-z0-9]|\.\d)|(?=T\d\d:)))"
)


def pseudonymize(
    docs: DataFrame, key: str, kinds: Collection[str] = PII_KINDS, text: str = "text"
) -> DataFrame:
    """Replace the personal data in each whole text, and list the ``kind`` and ``pseudonym`` of each value in ``pii``.

    ====== ============================================== ===============================================
    kind   valid if                                       what the pseudonym keeps
    ====== ============================================== ===============================================
    card   it starts with 2-6 and its Luhn digit is right length, first digit and a right Luhn digit
    iban   its mod-97 digits are right                    country, letter positions, right mod-97 digits
    ssn    area, group and serial can be issued           that they can
    phone  North American, or ``+`` and 8 to 15 digits    the numbering plan, or else the first two digits
    ip     no octet exceeds 255                           the width of each octet
    date   y-m-d, y/m/d, d.m.y or m/d/y in 1900 to 2099   the order of the fields
    email  it has a mailbox and a dotted domain           case, punctuation and the top-level domain
    ====== ============================================== ===============================================

    Everything else, invalid look-alikes included, stays as it is. Null text stays null, and like empty text lists
    nothing. Time is linear in a text's length. Rows are independent, so repeated ones stay equal and an empty table
    stays empty. An existing ``pii`` column is replaced.
    """
    found = docs.withColumn("pii", _find_pii(F.col(text), FeistelCipher(key), kinds))
    valid = F.filter("pii", lambda finding: finding.kind.isNotNull())
    return found.withColumns(
        {text: _apply_pseudonyms(F.col(text), F.col("pii")), "pii": valid}
    )


def pseudonymized_text(
    text: Column, key: str, kinds: Collection[str] = PII_KINDS
) -> Column:
    """The text that ``pseudonymize`` gives, as a single expression."""
    return evaluate_once(
        _find_pii(text, FeistelCipher(key), kinds),
        lambda findings: _apply_pseudonyms(text, findings),
    )


def restored_text(text: Column, key: str, kinds: Collection[str] = PII_KINDS) -> Column:
    """The text before it was pseudonymized. A day or month that had one digit may come back with a leading zero."""
    return evaluate_once(
        _find_pii(text, FeistelCipher(key, inverse=True), kinds),
        lambda findings: _apply_pseudonyms(text, findings),
    )


def _find_pii(text: Column, cipher: FeistelCipher, kinds: Collection[str]) -> Column:
    """The kind and pseudonym of each candidate in turn. One that isn't valid has no kind and stands for itself."""
    if not cipher.key:
        raise ValueError("Pseudonyms need a key")
    if not kinds or not {*kinds} <= {*PII_KINDS}:
        raise ValueError(f"Choose kinds among {', '.join(PII_KINDS)}")

    def finding(kind: str | None, pseudonym: Column) -> Column:
        return F.struct(
            F.lit(kind).cast("string").alias("kind"), pseudonym.alias("pseudonym")
        )

    def judged(value: Column) -> Column:
        def attempt(form: _PiiFormat) -> Column:
            pseudonym = F.when(
                value.rlike(rf"^(?:{form.pattern})\z"), form.pseudonym(value, cipher)
            )
            return evaluate_once(
                pseudonym, lambda new: F.when(new.isNotNull(), finding(form.kind, new))
            )

        return F.coalesce(
            *(
                attempt(form)
                for form in (_EMAIL_FORMAT, *_NUMERIC_FORMATS)
                if form.kind in kinds
            ),
            finding(None, value),
        )

    searched = F.when(text.rlike("[0-9@]"), text).otherwise("")
    return F.transform(
        F.regexp_extract_all(searched, F.lit(_CANDIDATE_PATTERN), 0), judged
    )


def _apply_pseudonyms(text: Column, findings: Column) -> Column:
    return F.when(
        F.size(findings) > 0,
        _interleave(F.split(text, _CANDIDATE_PATTERN), findings.pseudonym),
    ).otherwise(text)
