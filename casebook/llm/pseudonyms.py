"""Replaces personal data in texts by pseudonyms of the same format.

Numbers and dates that are valid in their format are permuted within it by a keyed Feistel network: a card number
becomes another card number with a right check digit, a date another date.  The permutation is one to one, so equal
values stay equal in all documents and different ones stay different.  Everything is built from Spark's own
expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
#: Days from ``FIRST_DAY`` that dates are permuted among: until 2099-11-13.
FIRST_DAY, DAY_HALVES = "1900-01-01", (250, 292)

EMAIL = r"[A-Za-z0-9](?:[A-Za-z0-9._%+-]{0,63})@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}"
#: With country code or brackets, area and exchange may be any; without, they start with 2 to 9.
PHONE = (
    r"(?:(?:(?:\+?1[ .-]?)?\(\d{3}\) ?|(?:\+1[ .-]?|1[ .-])\d{3}[ .-])\d{3}|(?:1[ .-]?)?[2-9]\d\d[ .-][2-9]\d\d)"
    r"[ .-]\d{4}(?!\d)"
)
CARD = r"\d(?:[ -]?\d){12,18}(?!\d)"
ADDRESS = r"(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d.]*\d)"
SOCIAL = r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?!\d)"
DATE = r"(?:19|20)\d\d-[01]\d-[0-3]\d(?!\d)|[0-3]?\d[./][01]?\d[./](?:19|20)\d\d(?!\d)"
#: An entry starts with a digit, plus sign or bracket that no digit precedes, or is an e-mail address.
PERSONAL = rf"(?<![A-Za-z0-9._%+-]){EMAIL}|(?<![\d.])(?:{DATE}|{SOCIAL}|{ADDRESS}|{PHONE}|{CARD})"


def _keyed(key: Column, kind: str, turn: int, value: Column) -> Column:
    """A number of 56 bits from a keyed hash."""
    text = F.concat(key, F.lit(f"|{kind}|{turn}|"), value.cast("string"), F.lit("|"), key)
    return F.conv(F.substring(F.sha2(text, 256), 1, 14), 16, 10).cast("bigint")


def permute(value: Column, halves: tuple[int, int], key: Column, kind: str) -> Column:
    """A keyed one-to-one map of the whole numbers from 0 to the product of ``halves`` less one."""
    a, b = halves
    state = F.array(F.struct(F.floor(value / b).cast("bigint").alias("x"), F.pmod(value, F.lit(b)).cast("bigint").alias("y")))
    for turn in range(ROUNDS):
        state = F.transform(state, _round(turn, a, b, key, kind))
    return F.transform(state, lambda v: v.x * b + v.y)[0]


def _round(turn: int, a: int, b: int, key: Column, kind: str) -> Callable[[Column], Column]:
    """One half moves on by a keyed function of the other, within its own range."""
    if turn % 2:
        return lambda v: F.struct(F.pmod(v.x + _keyed(key, kind, turn, v.y), F.lit(a)).alias("x"), v.y.alias("y"))
    return lambda v: F.struct(v.x.alias("x"), F.pmod(v.y + _keyed(key, kind, turn, v.x), F.lit(b)).alias("y"))


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, r"\D", "")


def _with_digits(form: Column, digits: Column) -> Column:
    """``form`` with its digits replaced, in order, by those of ``digits``."""
    step = lambda seen, c: F.struct(
        F.concat(seen.text, F.when(c.between("0", "9"), F.substring(digits, seen.place, F.lit(1))).otherwise(c)).alias("text"),
        (seen.place + c.between("0", "9").cast("int")).alias("place"),
    )
    start = F.struct(F.lit("").alias("text"), F.lit(1).alias("place"))
    return F.aggregate(F.split(form, ""), start, step, lambda seen: seen.text)


def _number(digits: Column, width: int) -> Column:
    return F.lpad(digits.cast("string"), width, "0")


def _card(text: Column, key: Column) -> Column:
    """Another number of the same length and first digit, with its check digit."""
    digits = _digits(text)
    out = text
    for length in range(13, 20):
        inner = length - 2
        halves = (10 ** (inner - inner // 2), 10 ** (inner // 2))
        body = F.concat(F.substring(digits, 1, 1), _number(permute(F.substring(digits, 2, inner).cast("bigint"), halves, key, f"card{length}"), inner))
        check = F.filter(F.sequence(F.lit(0), F.lit(9)), lambda d: F.call_function("luhn_check", F.concat(body, d.cast("string"))))[0]
        out = F.when(F.length(digits) == length, _with_digits(text, F.concat(body, check.cast("string")))).otherwise(out)
    return out


def _phone(text: Column, key: Column) -> Column:
    """Another number.  Those whose area and exchange start with 2 to 9 are permuted among themselves, and so are the others."""
    digits = _digits(text)
    own = F.substring(digits, -10, 10)
    area, exchange, line = (F.substring(own, at, n).cast("bigint") for at, n in ((1, 3), (4, 3), (7, 4)))

    def moved(place: Column, half: int, kind: str, parts: Callable[[Column], tuple[Column, Column]]) -> Column:
        """``place`` numbers area and exchange together; ``parts`` gives them back."""

        def written(v: Column) -> Column:
            new_area, new_exchange = parts(F.floor(v / 10_000))
            country = F.when(F.length(digits) > 10, "1").otherwise("")
            return _with_digits(text, F.concat(country, _number(new_area, 3), _number(new_exchange, 3), _number(F.pmod(v, F.lit(10_000)), 4)))

        return F.transform(F.array(permute(place * 10_000 + line, (half, half), key, kind)), written)[0]

    usual = moved(
        (area - 200) * 800 + exchange - 200, 80_000, "phone", lambda p: (F.floor(p / 800) + 200, F.pmod(p, F.lit(800)) + 200)
    )
    # The others are 200 areas with 1,000 exchanges each, and then 800 areas with 200.
    other = moved(
        F.when(area < 200, area * 1_000 + exchange).otherwise(200_000 + (area - 200) * 200 + exchange),
        60_000,
        "other phone",
        lambda p: (
            F.when(p < 200_000, F.floor(p / 1_000)).otherwise(F.floor((p - 200_000) / 200) + 200),
            F.when(p < 200_000, F.pmod(p, F.lit(1_000))).otherwise(F.pmod(p, F.lit(200))),
        ),
    )
    return F.when((area >= 200) & (exchange >= 200), usual).otherwise(other)


def _address(text: Column, key: Column) -> Column:
    number = F.aggregate(F.split(text, r"\."), F.lit(0).cast("bigint"), lambda n, part: n * 256 + part.cast("bigint"))
    bytes_of = lambda v: F.concat_ws(".", *[F.pmod(F.shiftright(v, s), F.lit(256)).cast("string") for s in (24, 16, 8, 0)])
    return F.transform(F.array(permute(number, (65_536, 65_536), key, "address")), bytes_of)[0]


def _social(text: Column, key: Column) -> Column:
    """Another number with a valid area (001-899 but 666), group and serial."""
    area, group, serial = (F.substring(text, at, n).cast("bigint") for at, n in ((1, 3), (5, 2), (8, 4)))
    place = area - F.when(area > 666, 2).otherwise(1)
    new = permute((place * 99 + group - 1) * 9_999 + serial - 1, (898 * 33, 3 * 9_999), key, "social")

    def written(v: Column) -> Column:
        place = F.floor(v / (99 * 9_999)) + 1
        return F.concat_ws(
            "-",
            _number(place + F.when(place >= 666, 1).otherwise(0), 3),
            _number(F.pmod(F.floor(v / 9_999), F.lit(99)) + 1, 2),
            _number(F.pmod(v, F.lit(9_999)) + 1, 4),
        )

    return F.transform(F.array(new), written)[0]


def _day(text: Column) -> Column:
    iso = F.try_to_date(text, "yyyy-MM-dd")
    return F.coalesce(iso, F.try_to_date(F.translate(text, ".", "/"), "d/M/yyyy"))


def _date(text: Column, key: Column) -> Column:
    """Another date, in the same order of parts; day and month get two digits."""
    new = permute(F.datediff(_day(text), F.lit(FIRST_DAY).cast("date")).cast("bigint"), DAY_HALVES, key, "date")
    day = F.date_add(F.lit(FIRST_DAY).cast("date"), new.cast("int"))
    slashed = F.when(F.contains(text, F.lit(".")), F.date_format(day, "dd.MM.yyyy")).otherwise(F.date_format(day, "dd/MM/yyyy"))
    return F.when(text.rlike("^....-"), F.date_format(day, "yyyy-MM-dd")).otherwise(slashed)


def _email(text: Column, key: Column) -> Column:
    name = F.translate(F.substring(F.sha2(F.concat(key, F.lit("|mail|"), F.lower(text)), 256), 1, 16), "0123456789", "ghijklmnop")
    return F.concat(name, F.lit("@mail.example"))


def _pseudonym(text: Column, key: Column) -> Column:
    in_range = F.datediff(_day(text), F.lit(FIRST_DAY).cast("date")).between(0, DAY_HALVES[0] * DAY_HALVES[1] - 1)
    return (
        F.when(F.contains(text, F.lit("@")), _email(text, key))
        .when(text.rlike(f"^(?:{DATE})$"), F.when(in_range, _date(text, key)).otherwise(text))
        .when(text.rlike(f"^(?:{SOCIAL})$"), _social(text, key))
        .when(text.rlike(f"^(?:{ADDRESS})$"), _address(text, key))
        .when(text.rlike(f"^(?:{PHONE})$"), _phone(text, key))
        .when(F.call_function("luhn_check", _digits(text)), _card(text, key))
        .otherwise(text)
    )


def pseudonymize(docs: DataFrame, key: str, text_column: str = "text") -> DataFrame:
    """All documents, with personal data in their texts replaced by pseudonyms.

    Found are e-mail addresses, dates, North American phone numbers, social security numbers, network addresses and
    card numbers with a right check digit; numbers that are not valid in their format stay.  All but e-mail addresses
    keep their format and are mapped one to one under ``key``; an e-mail address becomes one made from a keyed hash,
    in lower case.  Adds ``replaced``, the number of entries that changed, in place of a column of that name; all
    other columns stay.  Null and empty texts stay as they are; repeated rows get the same pseudonyms; an empty table
    gives an empty result.

    Whoever knows the key can reverse the pseudonyms, so it must not be empty.  It reaches the tasks as the value of a
    subquery and stands in no query plan, and so in no event log either.
    """
    if not key:
        raise ValueError("pseudonyms need a secret key")
    secret = docs.sparkSession.createDataFrame([(key,)], "key string").scalar()
    text = F.col(f"`{text_column}`")
    # Every entry holds a digit or an at sign, which is quickly looked for.
    entries = F.when(text.rlike("[0-9@]"), F.regexp_extract_all(text, F.lit(PERSONAL), F.lit(0))).otherwise(F.array().cast("array<string>"))
    found = docs.drop("replaced").withColumns({"__entries": entries, "__key": secret})
    found = found.withColumn("__new", F.transform("__entries", lambda entry: F.coalesce(_pseudonym(entry, F.col("__key")), entry)))
    between = F.split(text, PERSONAL, -1)
    rest = F.zip_with("__new", F.slice(between, F.lit(2), F.size("__new")), lambda new, after: F.concat(new, after))
    written = F.when(F.size("__entries") > 0, F.concat(between[0], F.array_join(rest, ""))).otherwise(text)
    changed = F.size(F.filter(F.zip_with("__entries", "__new", lambda a, b: a != b), lambda x: x))
    columns = [written.alias(c) if c == text_column else F.col(f"`{c}`") for c in docs.columns if c != "replaced"]
    return found.select(*columns, F.greatest(changed, F.lit(0)).alias("replaced"))
