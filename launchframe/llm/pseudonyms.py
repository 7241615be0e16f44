"""Replace personal numbers, dates and addresses by pseudonyms of the same format.

Card numbers, account numbers (IBAN), phone numbers, IP addresses and dates are validated and then permuted
by a keyed Feistel network within their own format: a card number becomes another card number with a right
check digit, a date another date. The same value always becomes the same pseudonym, so documents stay linked, and
different values stay different. The local part of an e-mail address is replaced letter by letter and
digit by digit from a keyed digest. Everything is built from column expressions.
"""

from __future__ import annotations

import os
import secrets
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_DATE = r"(?<![\w.-])(?:\d{4}-\d{2}-\d{2}|\d{2}\.\d{2}\.\d{4}|\d{2}/\d{2}/\d{4})(?![\w-])"
_IP = r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?![\w]|\.\d)"
#: The next digit of a phone number, unless a date or an address begins there; where the length is open, a card number neither.
_DIGIT = rf"(?:(?:[ ./-]\(?|\)[ ./-]?|\()(?!{_DATE}|{_IP}))?\d"
_NEXT = rf"(?![ -](?:\d{{13}}|\d{{4}} \d{{4}} \d{{4}} \d|\d{{4}}-\d{{4}}-\d{{4}}-\d|\d{{4}} \d{{6}} \d{{5}})){_DIGIT}"
_ALONE, _ENDS = r"(?<![\w+./-])", r"(?!\w|[.-]\d)"
_PHONES = (
    r"(?<![\w+])\+\d{1,3}[ .-]?\(?\d{3}\)?[ .-]?\d{3}[ .-]?\d{4}(?!\d)",
    rf"(?<![\w+])(?:\+|00)3[34](?: ?\(0\))?(?:{_DIGIT}){{9}}(?!\w)",  # France, Spain
    rf"(?<![\w+])(?:\+|00)44(?: ?\(0\))?(?:{_DIGIT}){{10}}(?!\w)",  # Great Britain
    rf"(?<![\w+])(?:\+|00)[1-9](?:{_NEXT}){{7,14}}(?!\w)",  # Germany and others, whose numbers differ in length
    rf"{_ALONE}\(\d{{3}}\)[ .-]?\d{{3}}[ .-]\d{{4}}{_ENDS}",  # (017) 555-7713
    rf"{_ALONE}\d{{3}}(?:-\d{{3}}-|\.\d{{3}}\.)\d{{4}}{_ENDS}",
    rf"{_ALONE}0[1-9](?:[ .-]?\d{{2}}){{4}}{_ENDS}",  # 01 23 45 67 89
    rf"{_ALONE}(?:0[1-9]\d|\(0[1-9]\d\)) \d{{4}} \d{{4}}{_ENDS}",  # 020 7946 0958
    rf"{_ALONE}(?!{_DATE})(?:0[1-9]|\(0(?=[1-9]\d{{1,4}}\)))(?:{_NEXT}){{7,10}}{_ENDS}",  # 030 12345678, 07700 900123
    rf"{_ALONE}(?:[6-9]\d{{2}} \d{{3}} \d{{3}}|[6-9]\d{{2}} \d{{2}} \d{{2}} \d{{2}}|[89]\d \d{{3}} \d{{2}} \d{{2}})(?!\w|[ .,-]?\d)",  # Spain
)
#: Groups of digits among which card numbers may stand, up to where a date, an address or a phone number begins.
_GROUP = r"\d++(?!\w|-(?!\d))"
_CARDS = (rf"(?<![\w.-])(?=\d(?:[ -]?\d){{12}}){_GROUP}"
          rf"(?:[ -](?!{_DATE}|{_IP}|0[1-9]\d?[ /-]\d|0[1-9]\d{{2,3}}(?:/\d{{5}}|[ -]\d{{7}})){_GROUP})*+")
#: What each kind looks like. A kind's pattern must not match text of a kind before it.
PATTERNS = {
    "email": r"(?<![\w.%+-])[\w.%+-]{1,64}+@[\w-]+(?:\.[\w-]+)+",
    "phone": "|".join(f"(?:{form})" for form in _PHONES),
    "date": _DATE,
    "ip": _IP,
    "card": _CARDS,
    "iban": r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
}
_CARD_DIGITS = (13, 19)
#: Country codes of one and two digits; all others have three.
_COUNTRY = r"^(?:\+|00)(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
_ANY = "|".join(f"(?:{pattern})" for pattern in PATTERNS.values())
_ROUNDS = 8
_DATE_FORMATS = ("yyyy-MM-dd", "dd.MM.yyyy", "MM/dd/yyyy", "dd/MM/yyyy")
#: Dates with slashes are read month first unless the first number is too large for a month.
_DAY_FIRST = r"^(?:1[3-9]|[23]\d)/"
_TRIES = 50
_FIRST_DAY, _DAYS = "1900-01-01", 73_049  # up to the end of 2099
_DAY_SIDES = (271, 270)  # their product is just above the number of days


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def _feistel(left: Column, right: Column, left_size: Column, right_size: Column, key: Column) -> Column:
    """A keyed permutation of the pairs ``(left, right)`` below the two sizes, as a struct."""
    def mixed(part: Column, round_: Column) -> Column:
        digest = F.sha2(F.concat_ws(":", key, round_.cast("string"), part.cast("string")), 256)
        return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")

    def step(state: Column, k: Column) -> Column:
        even = k % 2 == 0
        return F.struct(F.when(even, (state.left + mixed(state.right, k) % left_size) % left_size).otherwise(state.left).alias("left"),
                        F.when(even, state.right).otherwise((state.right + mixed(state.left, k) % right_size) % right_size).alias("right"))

    begin = F.struct(left.cast("long").alias("left"), right.cast("long").alias("right"))
    return F.aggregate(F.array(*map(F.lit, range(_ROUNDS))), begin, step)


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, r"\D", "")


def _permuted(digits: Column, key: Column) -> Column:
    """Another string of as many digits (at least 2, at most 36)."""
    n = F.length(digits)
    half = F.floor(n / 2).cast("int")
    size = lambda count: F.rpad(F.lit("1"), count + 1, "0").cast("long")
    parts = _feistel(F.substring(digits, F.lit(1), half), F.substring(digits, half + 1, n), size(half), size(n - half), key)
    return _let(parts, lambda p: F.concat(F.lpad(p.left.cast("string"), half, "0"), F.lpad(p.right.cast("string"), n - half, "0")))


def _filled(shape: Column, digits: Column) -> Column:
    """``shape`` with its digits replaced by ``digits`` in order."""
    place = lambda i: F.length(_digits(F.substring(shape, F.lit(1), i + 1)))
    return F.array_join(F.transform(F.split(shape, ""), lambda c, i: F.when(
        c.rlike(r"\d"), F.substring(digits, place(i), F.lit(1))).otherwise(c)), "")


def _check_digit(body: Column) -> Column:
    """The last digit that makes a card number valid after ``body``."""
    doubled = F.transform(F.split(F.reverse(body), ""), lambda c, i: c.cast("int") * F.when(i % 2 == 0, 2).otherwise(1))
    total = F.aggregate(doubled, F.lit(0), lambda s, x: s + x - F.when(x > 9, 9).otherwise(0))
    return ((10 - total % 10) % 10).cast("string")


def _card(value: Column, key: Column) -> Column:
    """The card number ``value`` renamed, or null if it is none."""
    def renamed(digits: Column) -> Column:
        body = F.substring(digits, F.lit(1), F.length(digits) - 1)
        other = _let(_permuted(body, key), lambda b: F.concat(b, _check_digit(b)))
        return F.when(F.length(digits).between(*_CARD_DIGITS) & (_check_digit(body) == F.right(digits, F.lit(1))),
                      _let(other, lambda d: _filled(value, d)))

    return _let(_digits(value), renamed)


def _cards(value: Column, key: Column) -> Column:
    """``value`` with the card numbers among its groups of digits renamed, and how many there are.

    From each group on, the longest run of whole groups with a right check digit is taken.
    """
    def within(groups: Column) -> Column:
        def step(state: Column, i: Column) -> Column:
            ahead = F.sequence(F.least(F.size(groups) - i, F.lit(_CARD_DIGITS[1])), F.lit(1), F.lit(-1))
            spans = F.filter(F.transform(ahead, lambda n: F.struct(n.alias("n"), F.array_join(F.slice(groups, i + 1, n), "").alias("old"))),
                             lambda s: F.length(_digits(s.old)).between(*_CARD_DIGITS))
            cards = F.filter(F.transform(spans, lambda s: F.struct(s.n.alias("n"), _card(s.old, key).alias("new"))), lambda s: s.new.isNotNull())
            return F.when(i < state.upto, state).otherwise(_let(F.get(cards, F.lit(0)), lambda card: F.struct(
                (i + F.coalesce(card.n, F.lit(1))).alias("upto"), F.concat(state.new, F.coalesce(card.new, groups[i])).alias("new"),
                (state.n + card.n.isNotNull().cast("int")).alias("n"))))

        begin = F.struct(F.lit(0).alias("upto"), F.lit("").alias("new"), F.lit(0).alias("n"))
        return F.aggregate(F.sequence(F.lit(0), F.size(groups) - 1), begin, step, lambda s: F.struct(F.when(s.n > 0, s.new).alias("new"), s.n.alias("n")))

    return _let(F.split(value, "(?<=[ -])"), within)


def _phone(value: Column, key: Column) -> Column:
    """The country code stays, or the zero before an area code."""
    def renamed(digits: Column) -> Column:
        code = F.length(_digits(F.regexp_extract(value, _COUNTRY, 0)))
        kept = F.when(value.rlike(f"^(?:{_PHONES[0]})$"), F.length(digits) - 10).when(code > 0, code).otherwise(digits.startswith("0").cast("int"))
        return _let(kept, lambda k: F.concat(F.substring(digits, F.lit(1), k), _permuted(F.substring(digits, k + 1, F.length(digits)), key)))

    return _let(_let(_digits(value), renamed), lambda d: _filled(value, d))


def _ip(value: Column, key: Column) -> Column:
    def renamed(octets: Column) -> Column:
        pair = lambda k: octets[k] * 256 + octets[k + 1]
        other = _feistel(pair(0), pair(2), F.lit(65_536), F.lit(65_536), key)
        text = _let(other, lambda p: F.concat_ws(".", *(x.cast("string") for h in (p.left, p.right) for x in (F.floor(h / 256), h % 256))))
        return F.when(F.array_max(octets) < 256, text)

    return _let(F.split(value, r"\.").cast("array<int>"), renamed)


def _date(value: Column, key: Column) -> Column:
    high, low = map(F.lit, _DAY_SIDES)
    first = F.lit(_FIRST_DAY).cast("date")

    def moved(day: Column) -> Column:
        return _let(_feistel(F.floor(day / low), day % low, high, low, key), lambda p: (p.left * low + p.right))

    def in_format(pattern: str, fits: Callable[[Column], Column] = lambda day: F.lit(True)) -> Column:
        def renamed(day: Column) -> Column:
            # The permutation also covers numbers that are no day, or none that fits; from those it goes on.
            right = lambda d: (d < _DAYS) & fits(F.date_add(first, d.cast("int")))
            other = F.aggregate(F.sequence(F.lit(1), F.lit(_TRIES)), moved(day), lambda d, _: F.when(right(d), d).otherwise(moved(d)))
            return F.when((day >= 0) & (day < _DAYS), other)

        day = F.datediff(F.try_to_date(value, pattern), first).cast("long")
        return F.date_format(F.date_add(first, _let(day, renamed).cast("int")), pattern)

    return F.when(value.contains("-"), in_format(_DATE_FORMATS[0])).when(value.contains("."), in_format(_DATE_FORMATS[1])).when(
        value.rlike(_DAY_FIRST), in_format(_DATE_FORMATS[3], lambda day: F.day(day) > 12)).otherwise(in_format(_DATE_FORMATS[2]))


def _remainder(account: Column) -> Column:
    """The remainder that an account number leaves; 1 if its check digits are right."""
    plain = F.replace(account, F.lit(" "), F.lit(""))
    signs = F.split(F.concat(F.substring(plain, 5, 99), F.substring(plain, 1, 4)), "")
    return F.aggregate(signs, F.lit(0), lambda rest, sign: F.when(sign == "", rest).when(
        sign.rlike("[0-9]"), (rest * 10 + sign.try_cast("int")) % 97).otherwise((rest * 100 + F.ascii(sign) - 55) % 97))


def _iban(value: Column, key: Column) -> Column:
    """The country and all letters stay; the digits change, and the check digits with them."""
    def renamed(digits: Column) -> Column:
        unchecked = _let(_filled(value, F.concat(F.lit("00"), digits)), _remainder)
        return _filled(value, F.concat(F.lpad((98 - unchecked).cast("string"), 2, "0"), digits))

    others = _let(_digits(value), lambda digits: _permuted(F.substring(digits, F.lit(3), F.length(digits)), key))
    return _let(others, renamed)


def _email(value: Column, key: Column) -> Column:
    local = F.substring_index(value, "@", 1)

    def renamed(digest: Column) -> Column:
        number = lambda i: F.conv(F.substring(digest, 2 * i + 1, F.lit(2)), 16, 10).cast("int")
        return F.array_join(F.transform(F.split(local, ""), lambda c, i: F.when(c.rlike("[0-9]"), (number(i) % 10).cast("string")).when(
            c.rlike("[A-Za-z]"), F.char(97 + number(i) % 26)).otherwise(c)), "")

    return F.concat(_let(F.sha2(F.concat_ws(":", key, F.lower(value)), 512), renamed), F.lit("@"), F.substring_index(value, "@", -1))


_RENAME = {"email": _email, "phone": _phone, "date": _date, "ip": _ip, "iban": _iban}


def pseudonymise(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``row`` (all columns of ``docs``), the new ``text`` and the number replaced of each kind.

    Numbers that fail their check, and dates outside 1900 to 2099, stay as they are. A null text stays
    null; an empty one stays empty; texts of any length are read whole; each row by itself, repeated
    rows too. An empty table gives no rows. Columns of ``docs`` keep their names inside ``row``. The key comes
    from a subquery, so it stands in no query plan and no event log.
    """
    text, secret = docs[text_col], docs.sparkSession.createDataFrame([(key,)], "key string").scalar()

    def kind_of(value: Column) -> Column:
        kind = F.coalesce(*(F.when(value.rlike(f"^(?:{pattern})$"), F.lit(kind)) for kind, pattern in PATTERNS.items()))
        account = (_remainder(value) == 1) & (F.length(_digits(value)) > 3)
        return _let(kind, lambda k: F.when((k == "iban") & ~account, "card").otherwise(k))  # a card number may stand behind a code

    def rename(value: Column) -> Column:
        def chosen(kind: Column) -> Column:
            own = lambda name: F.concat(F.col("secret"), F.lit(f":{name}"))
            one = F.coalesce(*(F.when(kind == name, f(value, own(name))) for name, f in _RENAME.items()))
            return F.when(kind == "card", _cards(value, own("card"))).otherwise(F.struct(one.alias("new"), F.lit(1).alias("n")))
        return _let(kind_of(value), lambda kind: _let(chosen(kind), lambda c: F.struct(
            kind.alias("kind"), value.alias("old"), c.new.alias("new"), c.n.alias("n"))))

    worth = F.col("whole").rlike("[0-9@]")
    found = F.when(worth, F.transform(F.regexp_extract_all("whole", F.lit(_ANY), F.lit(0)), rename))
    keyed = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"), text.alias("whole"), secret.alias("secret"))
    parts = keyed.select("row", "whole", F.inline(F.array(F.struct(found.alias("found"), F.when(worth, F.split("whole", _ANY)).alias("gaps")))))
    joined = F.array_join(F.transform("gaps", lambda gap, i: F.concat(
        gap, F.coalesce(F.get("found", i)["new"], F.get("found", i)["old"], F.lit("")))), "")
    def count(kind: str) -> Column:
        replaced = F.filter("found", lambda f: (f.kind == kind) & f.new.isNotNull())
        return F.coalesce(F.aggregate(replaced, F.lit(0), lambda total, f: total + f.n), F.lit(0)).cast("long").alias(f"n_{kind}")

    return parts.select("row", F.coalesce(joined, "whole").alias("text"), *map(count, PATTERNS))


def pseudonyms_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with pseudonyms, under the key in ``PSEUDONYM_KEY`` or else one for this run."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    key = os.environ.get("PSEUDONYM_KEY") or secrets.token_hex(16)
    return pseudonymise(docs, key).select("row.doc_id", "text", *(f"n_{kind}" for kind in PATTERNS))
