"""Pseudonyms for personal numbers, dates and addresses that keep their format.

A value is found by its form, checked, and replaced by another value of the same
form through a keyed Feistel network: a one-to-one map of all values of the form,
so equal values have equal pseudonyms in every document and different values
have different ones.  Whoever has the key can tell them apart; nobody else can
tell which value was there.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
_DAY, _MONTH, _YEAR = r"(?:0?[1-9]|[12]\d|3[01])", r"(?:0?[1-9]|1[0-2])", r"(?:19|20)\d\d"
#: Countries by the length of their IBANs.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH CR HR LI LV",
    22: "BG BH DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST", 26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}
_IBAN = "|".join(rf"(?:{c.replace(' ', '|')})\d\d(?: ?[A-Z0-9]){{{n - 4}}}" for n, c in IBAN_COUNTRIES.items())
#: Forms of personal data, looked for in this order at each place.  Digits may not go on at either side.
#: The regular expression engine needs stack for each repeat of a group, so every group has a bound.
PATTERNS = {
    "email": r"(?<![\w.+-])[\w.+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+){0,125}\.[A-Za-z]{2,}",  # names have 127 labels at most
    "ip": rf"(?<![\d.])(?:{_OCTET}\.){{3}}{_OCTET}(?!\d|\.\d)",
    "date": r"(?<![\d-])(?:19|20)\d\d-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])(?![\d-])"
            rf"|(?<![\d/])(?<!\d\.)(?:{_YEAR}(?:\.{_MONTH}\.|/{_MONTH}/){_DAY}|(?:{_DAY}\.{_DAY}\.|{_DAY}/{_DAY}/){_YEAR})(?![\d/]|\.\d)",
    "phone": r"(?<![\d+])\+\d{1,3}[ .-]?\(?\d{2,4}\)?(?:[ .-]?\d{2,4}){2,3}(?!\d)",
    "iban": rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}\d\d)(?:{_IBAN})(?![A-Za-z0-9])",
    "ssn": r"(?<![\d-])(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\d-])",
    "card": r"(?<![\d-])(?:\d{4}(?:[ -]\d{4}){3}[ -]\d{3,4}|\d{4}[ -]\d{6}[ -]\d{4,5}|\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7})(?!\d)",
    # North American numbers: neither area nor exchange begins with 0 or 1 or ends in 11
    "area_phone": r"(?<![\d+-])(?<!\d\.)(?:1[ .-])?(?:\((?!.11)[2-9]\d\d\)[ .-]?|(?!.11)[2-9]\d\d[ .-])(?!.11)[2-9]\d\d[ .-]\d{4}(?![\d-]|\.\d)",
    # elsewhere: 9 to 12 digits from a 0 on, 10 or 11 if nothing parts them
    "trunk_phone": r"(?<![\d+-])(?<!\d[./,])(?<!ISBN.{0,6})(?!\d{9}(?!\d)|\d{12})\(?0[1-9](?:(?:[ ./-]|\)[ ]?)?\d){7,10}(?<=\d\d)(?![\d-]|[.,/]\d)",
}
ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())
#: What every text with such a value has somewhere; quicker to look for.
HINT = r"@|\d[\d ./()-]{5}|[A-Z]{2}\d\d ?[A-Z0-9]{4}"
_LETTERS, _DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
#: Steps in which a date surely comes to another of its kind.
DATE_STEPS = 100


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def _stream(key: str, kind: str, turn: Column, half: Column, n: Column) -> Column:
    """128 hexadecimal digits that depend on the key and on all that is given."""
    return F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), n.cast("string"), turn.cast("string"), half.cast("string")), 512)


def _number(hexadecimal: Column, digits: int) -> Column:
    return F.conv(F.substring(hexadecimal, 1, digits), 16, 10).cast("long")


def permuted_number(x: Column, left: int, right: int, key: str, kind: str) -> Column:
    """A keyed one-to-one map of the numbers from 0 to ``left * right - 1``."""
    def turn(s: Column, i: Column) -> Column:
        a = (s["a"] + _number(_stream(key, kind, i, s["b"], F.lit(left)), 12)) % left
        b = (s["b"] + _number(_stream(key, kind, i, s["a"], F.lit(right)), 12)) % right
        return F.when(i % 2 == 0, F.struct(a.alias("a"), s["b"].alias("b"))).otherwise(F.struct(s["a"].alias("a"), b.alias("b")))

    start = F.struct(F.floor(x / right).cast("long").alias("a"), (x % right).cast("long").alias("b"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn, lambda s: s["a"] * right + s["b"])


def permuted_string(x: Column, alphabet: str, key: str, kind: str) -> Column:
    """A keyed one-to-one map of the strings over ``alphabet`` of each length, up to 60 characters."""
    def shifted(half: Column, stream: Column) -> Column:
        def shift(c: Column, k: Column) -> Column:
            by = F.conv(F.substr(stream, k * 4 + 1, F.lit(4)), 16, 10).cast("int")
            return F.substr(F.lit(alphabet), (F.instr(F.lit(alphabet), c) - 1 + by) % len(alphabet) + 1, F.lit(1))

        return F.when(half == "", "").otherwise(F.array_join(F.transform(F.split(half, ""), shift), ""))

    def turn(s: Column, i: Column) -> Column:
        n = F.length(s["a"]) + F.length(s["b"])
        return F.when(i % 2 == 0, F.struct(shifted(s["a"], _stream(key, kind, i, s["b"], n)).alias("a"), s["b"].alias("b"))).otherwise(
            F.struct(s["a"].alias("a"), shifted(s["b"], _stream(key, kind, i, s["a"], n)).alias("b")))

    middle = F.floor(F.length(x) / 2).cast("int")
    start = F.struct(F.substr(x, F.lit(1), middle).alias("a"), F.substr(x, middle + 1).alias("b"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn, lambda s: F.concat(s["a"], s["b"]))


def _refilled(form: Column, kept: str, new: Column) -> Column:
    """``form`` with its characters outside the class ``kept`` replaced by those of ``new``, in order."""
    def put(s: Column, c: Column) -> Column:
        return F.when(c.rlike(f"^{kept}$"), F.struct(F.concat(s["done"], c).alias("done"), s["at"].alias("at"))).otherwise(
            F.struct(F.concat(s["done"], F.substr(new, s["at"], F.lit(1))).alias("done"), (s["at"] + 1).alias("at")))

    return F.aggregate(F.split(form, ""), F.struct(F.lit("").alias("done"), F.lit(1).alias("at")), put, lambda s: s["done"])


def _check_digit(body: Column) -> Column:
    """The digit that makes ``body`` followed by it pass the Luhn check."""
    def add(total: Column, c: Column, double: Column) -> Column:
        d = c.cast("int") * F.when(double, 2).otherwise(1)
        return total + d % 10 + F.floor(d / 10).cast("int")

    digits = F.zip_with(F.split(F.reverse(body), ""), F.sequence(F.lit(1), F.length(body)), lambda c, k: F.struct(c.alias("c"), k.alias("k")))
    return F.aggregate(digits, F.lit(0), lambda t, x: add(t, x["c"], x["k"] % 2 == 1), lambda t: (10 - t % 10) % 10)


def _email(value: Column, key: str) -> Column:
    """The name before the @ changes, letters to letters and digits to digits; its host stays."""
    name = F.lower(F.substring_index(value, "@", 1))
    letters = _refilled(name, "[^a-z]", permuted_string(F.regexp_replace(name, "[^a-z]", ""), "abcdefghijklmnopqrstuvwxyz", key, "letters"))
    both = _with(letters, lambda n: _refilled(n, "[^0-9]", permuted_string(F.regexp_replace(n, "[^0-9]", ""), "0123456789", key, "digits")))
    return F.concat(both, F.lit("@"), F.substring_index(value, "@", -1))


def _ip(value: Column, key: str) -> Column:
    number = F.aggregate(F.split(value, r"\."), F.lit(0).cast("long"), lambda n, octet: n * 256 + octet.cast("long"))
    return _with(permuted_number(number, 1 << 16, 1 << 16, key, "ip"),
                 lambda n: F.array_join(F.transform(F.array(*[F.lit(24 - 8 * k) for k in range(4)]), lambda k: F.floor(n / F.pow(F.lit(2), k)).cast("long") % 256), "."))


def _date(value: Column, key: str) -> Column:
    """Dates from 1900 to 2099, which are 17 times 4297 days; null for what is no date.

    Order, marks and leading zeros stay.  With the year last, a number above 12 is
    the day; if there is none, the day comes first before dots and second before
    slashes.  Days above 12 get days above 12 and others others, so that the new
    date is read in the same order and no two dates become one.
    """
    first = F.lit("1900-01-01").cast("date")

    def permuted(day: Column) -> Column:
        def late(n: Column) -> Column:
            return F.day(F.date_add(first, n.cast("int"))) > 12

        def step(s: Column, _: Column) -> Column:
            new = _with(permuted_number(s["n"], 17, 4297, key, "date"), lambda n: F.struct(n.alias("n"), (late(n) == late(day)).alias("done")))
            return F.when(s["done"], s).otherwise(new)

        return F.aggregate(F.sequence(F.lit(1), F.lit(DATE_STEPS)), F.struct(day.cast("long").alias("n"), F.lit(False).alias("done")), step, lambda s: s["n"])

    def of_parts(p: Column) -> Column:
        mark, year_first = F.regexp_extract(value, "[./-]", 0), F.length(p[0]) == 4
        day_first = ~year_first & ((p[0].cast("int") > 12) | (p[1].cast("int") <= 12) & (mark == "."))
        year, month = F.when(year_first, p[0]).otherwise(p[2]), F.when(day_first | year_first, p[1]).otherwise(p[0])
        day = F.when(year_first, p[2]).when(day_first, p[0]).otherwise(p[1])
        short = F.length(value) < 10

        def written(d: Column) -> Column:
            y, m, n = F.year(d).cast("string"), *[F.when(short, x.cast("string")).otherwise(F.lpad(x.cast("string"), 2, "0")) for x in (F.month(d), F.day(d))]
            return F.when(year_first, F.concat(y, mark, m, mark, n)).when(day_first, F.concat(n, mark, m, mark, y)).otherwise(F.concat(m, mark, n, mark, y))

        number = F.date_diff(F.concat_ws("-", year, month, day).try_cast("date"), first)
        return _with(number, lambda n: F.when(n.isNotNull(), _with(F.date_add(first, permuted(n).cast("int")), written)))

    return _with(F.split(value, "[./-]"), of_parts)


def _phone(value: Column, key: str) -> Column:
    """The country code, up to the first mark after it, stays; without a mark it is one digit."""
    code = F.regexp_extract(value, r"^(\+(?:\d{1,3}(?=\D)|\d))", 1)
    rest = F.substr(value, F.length(code) + 1)
    return F.concat(code, _refilled(rest, "[^0-9]", permuted_string(F.regexp_replace(rest, "[^0-9]", ""), "0123456789", key, "phone")))


def _area_phone(value: Column, key: str) -> Column:
    """Area, exchange and line change within the numbers that there can be; a leading 1 stays."""
    def code(digits: Column) -> Column:  # from 200 to 999 without those that end in 11
        n = digits.cast("int") - 200
        return F.floor(n / 100) * 99 + n % 100 - F.when(n % 100 > 11, 1).otherwise(0)

    def of_code(n: Column) -> Column:
        return (200 + F.floor(n / 99) * 100 + n % 99 + F.when(n % 99 >= 11, 1).otherwise(0)).cast("string")

    def written(n: Column) -> Column:
        return F.concat(of_code(F.floor(n / 10000 / 792)), of_code(F.floor(n / 10000) % 792), F.lpad((n % 10000).cast("string"), 4, "0"))

    start = F.regexp_extract(value, r"^(1[ .-])?", 0)
    rest = F.substr(value, F.length(start) + 1)
    number = _with(F.regexp_replace(rest, "[^0-9]", ""), lambda d: (
        (code(F.substring(d, 1, 3)) * 792 + code(F.substring(d, 4, 3))) * 10000 + F.substring(d, 7, 4).cast("int")).cast("long"))
    return F.concat(start, _refilled(rest, "[^0-9]", _with(permuted_number(number, 792 * 792, 10000, key, "area_phone"), written)))


def _trunk_phone(value: Column, key: str) -> Column:
    """The leading 0 and the digit after it stay."""
    start = F.regexp_extract(value, r"^\(?0\d", 0)
    rest = F.substr(value, F.length(start) + 1)
    return F.concat(start, _refilled(rest, "[^0-9]", permuted_string(F.regexp_replace(rest, "[^0-9]", ""), _DIGITS, key, "trunk_phone")))


def _ssn(value: Column, key: str) -> Column:
    """Areas from 001 to 899 without 666, groups from 01, serial numbers from 0001."""
    area, group, serial = (F.substring(value, at, n).cast("long") for at, n in ((1, 3), (5, 2), (8, 4)))
    number = ((area - F.when(area > 666, 2).otherwise(1)) * 99 + group - 1) * 9999 + serial - 1

    def written(n: Column) -> Column:
        k = F.floor(n / 9999 / 99)
        parts = (k + F.when(k >= 665, 2).otherwise(1), 3), (F.floor(n / 9999) % 99 + 1, 2), (n % 9999 + 1, 4)
        return F.concat_ws("-", *[F.lpad(x.cast("string"), size, "0") for x, size in parts])

    return _with(permuted_number(number, 898 * 99, 9999, key, "ssn"), written)


def _iban(value: Column, key: str) -> Column:
    """The country stays, letters become letters and digits digits, the check digits follow; null if they are wrong."""
    def check(country: Column, account: Column) -> Column:
        def add(rest: Column, c: Column) -> Column:
            letter = F.instr(F.lit(_LETTERS), c)
            return F.when(letter > 0, rest * 100 + letter + 9).otherwise(rest * 10 + F.instr(F.lit(_DIGITS), c) - 1) % 97

        rest = F.aggregate(F.split(F.concat(account, country, F.lit("00")), ""), F.lit(0), add)
        return F.lpad((98 - rest).cast("string"), 2, "0")

    def changed(account: Column) -> Column:
        letters = _refilled(account, "[^A-Z]", permuted_string(F.regexp_replace(account, "[^A-Z]", ""), _LETTERS, key, "iban letters"))
        return _with(letters, lambda a: _refilled(a, "[^0-9]", permuted_string(F.regexp_replace(a, "[^0-9]", ""), _DIGITS, key, "iban digits")))

    def of_whole(whole: Column) -> Column:
        country, account = F.substring(whole, 1, 2), F.substr(whole, F.lit(5))
        new = _with(changed(account), lambda a: F.concat(country, check(country, a), a))
        return F.when(F.substring(whole, 3, 2) == check(country, account), _refilled(value, " ", new))

    return _with(F.replace(value, F.lit(" "), F.lit("")), of_whole)


def _card(value: Column, key: str) -> Column:
    """A number that passes the Luhn check gets another that does; null for one that fails, which is no card's.

    Of five groups, the first four or the last four may be the card's.
    """
    def of_number(number: Column) -> Column:
        def of_digits(digits: Column) -> Column:
            body = F.substr(digits, F.lit(1), F.length(digits) - 1)
            new = _with(permuted_string(body, _DIGITS, key, "card"), lambda new: F.concat(new, _check_digit(new).cast("string")))
            return F.when((F.length(digits) <= 19) & (F.substr(digits, F.length(digits)).cast("int") == _check_digit(body)), _refilled(number, "[^0-9]", new))

        return _with(F.regexp_replace(number, "[^0-9]", ""), of_digits)

    def of_part(at: Column) -> Column:
        return F.concat(F.substr(value, F.lit(1), at), of_number(F.substr(value, at + 1, F.lit(19))), F.substr(value, at + 20))

    five = F.length(value) > 19
    return F.coalesce(of_number(value), F.when(five, of_part(F.lit(0))), F.when(F.length(value) == 24, of_part(F.lit(5))))


_MAPS = {"email": _email, "ip": _ip, "date": _date, "phone": _phone, "iban": _iban, "ssn": _ssn, "card": _card, "area_phone": _area_phone,
         "trunk_phone": _trunk_phone}


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one value that has one of the forms in ``PATTERNS``; null if it fails the check of its form."""
    chosen = None
    for kind, pattern in PATTERNS.items():
        condition = value.rlike(f"^(?:{pattern})$")
        chosen = F.when(condition, _MAPS[kind](value, key)) if chosen is None else chosen.when(condition, _MAPS[kind](value, key))
    return chosen


def pseudonymised(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's text with personal data replaced by pseudonyms.

    One row per input row: the id, the text, and ``n_replaced``, how many values
    were replaced in it.  Other columns are ignored, whatever their names.  What
    has the form of such a value but fails its check stays as it is and is not
    counted; so do texts without such values.  Null stays null.
    """
    text = F.col("text")
    found = F.when(text.rlike(HINT), F.regexp_extract_all(text, F.lit(ANY), F.lit(0)))
    values = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).withColumn("found", F.coalesce(found, F.array().cast("array<string>")))
    checked = F.transform("found", lambda v: _with(pseudonym(v, key), lambda p: F.struct(F.coalesce(p, v).alias("text"), p.isNotNull().alias("new"))))
    values = values.withColumn("checked", checked)
    n = F.size(F.filter("checked", lambda c: c["new"]))
    joined = F.array_join(F.zip_with(F.split(text, ANY, -1), "checked", lambda gap, c: F.concat(gap, F.coalesce(c["text"], F.lit("")))), "")
    return values.select(F.col("id").alias(id_col), F.when(n > 0, joined).otherwise(text).alias(text_col), n.cast("long").alias("n_replaced"))
