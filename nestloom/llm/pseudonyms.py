"""Replaces personal numbers, dates and addresses in texts by pseudonyms of the same format.

Each value found is checked (card numbers by their check digit, dates by the
calendar, network addresses by their range) and then permuted within its format
by a keyed Feistel network. Equal values get equal pseudonyms in every document,
different ones stay different, and who holds the key can undo it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
#: Symbols permuted together; a longer value is permuted in stretches, each depending on those before.
STRETCH = 20
EMAIL = r"(?<![\p{L}\p{N}_.+%-])[\p{L}\p{N}_.+%-]++@(?:[\p{L}\p{N}-]++\.)+[\p{L}]{2,}"
HEX_SECRET = r"(?<![\p{L}\p{N}])[0-9a-fA-F]{32,128}(?![\p{L}\p{N}])"
PHONE = r"(?:\+\d{1,3}[^\p{L}\p{N}]{0,4})?\(\d{3}\)[^\p{L}\p{N}]{0,4}\d{3}[ .-]\d{4}(?!\d)|(?<![\d-])(?:\+\d{1,3}[ .-]?)?\d{3}[.-]\d{3}[.-]\d{4}(?![\d-])|\+\d{1,3}(?:[ .-]?\d{2,4}){3,4}(?!\d)"
ADDRESS = r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)"
DATE = r"(?<![\d-])\d{4}-\d{2}-\d{2}(?![\d-])|(?<![\d./])\d{2}(?:\.\d{2}\.|/\d{2}/)\d{4}(?![\d/])"
SOCIAL = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
CARD = r"(?<![\d-])\d(?:[ -]?\d){12,18}(?![\d-])"
#: In the order in which they are tried.
FORMATS = {"email": EMAIL, "secret": HEX_SECRET, "phone": PHONE, "address": ADDRESS, "date": DATE, "social": SOCIAL, "card": CARD}
_ANY = "|".join(FORMATS.values())
#: Dates are permuted among the 250 * 292 days from 1900-01-01 to 2099-11-12, earlier and later ones within as many days each.
_DAYS = (250, 292)
#: The first and last such span that lies between the years 1 and 9999, counted from the one that begins in 1900.
_SPANS = (-9, 39)
#: Social security numbers have 898 areas (001 to 899 without 666), 99 groups and 9999 serial numbers.
_AREAS, _GROUPS, _SERIALS = 898, 99, 9999
#: Dates written month first are permuted among the 220 * 201 days after the 12th from 1900-01-13 to 2099-11-20.
_LATE_DAYS = (220, 201)


def feistel(left: Column, right: Column, left_size: Column, right_size: Column, key: str, tweak: Column) -> Column:
    """Permute the pairs (0 <= left < left_size, 0 <= right < right_size); returns a struct of l and r."""

    def turn(s: Column, i: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", F.lit(key), tweak, i, s["r"]), 256)
        noise = F.conv(F.substring(digest, 1, 14), 16, 10).cast("long")
        return F.struct(s["r"].alias("l"), ((s["l"] + noise) % s["m"]).alias("r"), s["k"].alias("m"), s["m"].alias("k"))

    long = lambda c: c.cast("long")
    start = F.struct(long(left).alias("l"), long(right).alias("r"), long(left_size).alias("m"), long(right_size).alias("k"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn)


def _bound(value: Column, use) -> Column:
    """``use(value)`` with the value worked out once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _symbols(symbols: Column, radix: int, key: str, tweak: Column) -> Column:
    """Permute a string of digits of a radix (lower case) among those of its length."""

    def stretch(at: Column) -> Column:
        part = F.substr(symbols, at, F.lit(STRETCH))
        half = F.floor(F.length(part) / 2).cast("int")
        rest = F.length(part) - half
        number = lambda s: F.coalesce(F.conv(F.when(F.length(s) > 0, s), radix, 10).cast("long"), F.lit(0))
        power = lambda n: F.round(F.pow(F.lit(float(radix)), n))
        done = feistel(
            number(F.substr(part, F.lit(1), half)), number(F.substr(part, half + 1, rest)), power(half), power(rest),
            key, F.concat_ws("|", tweak, F.length(part), F.substr(symbols, F.lit(1), at - 1)),
        )
        text = lambda n, size: F.when(size > 0, F.lpad(F.lower(F.conv(n.cast("string"), 10, radix)), size, F.lit("0"))).otherwise(F.lit(""))
        return _bound(done, lambda d: F.concat(text(d["l"], half), text(d["r"], rest)))

    return F.when(F.length(symbols) > 0, F.array_join(F.transform(F.sequence(F.lit(1), F.length(symbols), F.lit(STRETCH)), stretch), "")).otherwise(F.lit(""))


def _filled(form: Column, symbol: str, symbols: Column) -> Column:
    """``form`` with its characters that match ``symbol`` replaced by ``symbols`` in turn, capitals kept."""

    def put(s: Column, c: Column) -> Column:
        new = F.substr(symbols, s["i"], F.lit(1))
        new = F.when(F.lower(c) != c, F.upper(new)).otherwise(new)
        hit = c.rlike(symbol)
        return F.struct(F.concat(s["out"], F.when(hit, new).otherwise(c)).alias("out"), (s["i"] + F.when(hit, 1).otherwise(0)).alias("i"))

    start = F.struct(F.lit("").alias("out"), F.lit(1).alias("i"))
    return F.aggregate(F.split(form, ""), start, put, lambda s: s["out"])


def _luhn(digits: Column) -> Column:
    """The sum that a card number's check digit makes a multiple of 10."""
    doubled = lambda d: F.when(d > 4, 2 * d - 9).otherwise(2 * d)
    each = F.transform(F.split(F.reverse(digits), ""), lambda c, i: F.when(i % 2 == 1, doubled(c.cast("int"))).otherwise(c.cast("int")))
    return F.aggregate(each, F.lit(0), lambda a, b: a + b)


def _permuted_form(value: Column, symbol: str, radix: int, key: str, kind: str, tweak: Column | None = None) -> Column:
    bare = F.lower(F.regexp_replace(value, f"(?!{symbol}).", ""))
    return _bound(_symbols(bare, radix, key, F.lit(kind) if tweak is None else F.concat_ws("|", F.lit(kind), tweak)), lambda s: _filled(value, symbol, s))


def _email(value: Column, key: str) -> Column:
    name, rest = F.substring_index(value, "@", 1), F.substring_index(value, "@", -1)
    other = F.lower(F.concat_ws("@", F.regexp_replace(name, "[A-Za-z0-9]", ""), rest))
    # letters beyond a-z would show through, so they become x
    plain = F.regexp_replace(name, r"[^\x00-\x7f]", "x")
    return F.concat(_permuted_form(plain, "[A-Za-z0-9]", 36, key, "email", other), F.lit("@"), rest)


def _phone(value: Column, key: str) -> Column:
    # the country code stays and has no part in the rest, so a number with and without it stays linked
    country = F.regexp_extract(value, r"^\+\d{1,3}(?=[^\d])", 0)
    return F.concat(country, _permuted_form(F.substr(value, F.length(country) + 1), r"\d", 10, key, "phone"))


def _address(value: Column, key: str) -> Column:
    part = F.transform(F.split(value, r"\."), lambda p: p.cast("int"))
    at = lambda i: F.element_at(part, i)
    done = feistel(at(1) * 256 + at(2), at(3) * 256 + at(4), F.lit(65536), F.lit(65536), key, F.lit("address"))
    shown = lambda d: F.concat_ws(".", F.floor(d["l"] / 256), d["l"] % 256, F.floor(d["r"] / 256), d["r"] % 256)
    return F.when(F.forall(part, lambda p: p < 256), _bound(done, shown)).otherwise(value)


def _late_days_before(month: Column) -> Column:
    """How many days after the 12th of a month lie between 1900-01-01 and a month, counted from 0 for January 1900."""
    first = F.lit("1900-01-01").cast("date")
    return F.datediff(F.add_months(first, month.cast("int")), first) - 12 * month


def _month_first(value: Column, key: str) -> Column:
    """The pseudonym of a date like 12/25/1980: another one after the 12th, so that it can't be read day first either."""
    part = lambda at, n: F.substring(value, at, n).cast("int")
    valid = F.concat_ws("-", F.substring(value, 7, 4), F.substring(value, 1, 2), F.substring(value, 4, 2)).try_cast("date").isNotNull()
    place = _late_days_before((part(7, 4) - 1900) * 12 + part(1, 2) - 1) + part(4, 2) - 13
    size = _LATE_DAYS[0] * _LATE_DAYS[1]
    done = feistel(F.floor(place / _LATE_DAYS[1]), place % _LATE_DAYS[1], F.lit(_LATE_DAYS[0]), F.lit(_LATE_DAYS[1]), key, F.lit("date|month first"))

    def shown(at: Column) -> Column:
        # 2400 months have 44249 such days; the month by their mean is off by one at most
        near = F.floor(at * 2400 / 44249)
        month = near - 1 + (at >= _late_days_before(near)).cast("int") + (at >= _late_days_before(near + 1)).cast("int")
        return _bound(month, lambda m: F.concat_ws(
            "/", F.lpad((m % 12 + 1).cast("string"), 2, "0"), (at - _late_days_before(m) + 13).cast("string"), (F.floor(m / 12) + 1900).cast("string")
        ))

    new = _bound(_bound(done, lambda d: d["l"] * _LATE_DAYS[1] + d["r"]), shown)
    return F.when(valid & (part(4, 2) > 12) & (place >= 0) & (place < size), new).otherwise(value)


def _date(value: Column, key: str) -> Column:
    form = F.when(value.contains("-"), "yyyy-MM-dd").when(value.contains("/"), "dd/MM/yyyy").otherwise("dd.MM.yyyy")
    iso = F.when(value.contains("-"), value).otherwise(F.concat_ws("-", F.substring(value, 7, 4), F.substring(value, 4, 2), F.substring(value, 1, 2)))
    day = F.datediff(iso.try_cast("date"), F.lit("1900-01-01").cast("date"))
    size = _DAYS[0] * _DAYS[1]
    span, place = F.floor(day / size), F.pmod(day, F.lit(size))
    tweak = F.when(span == 0, "date").otherwise(F.concat_ws("|", F.lit("date"), span))
    done = feistel(F.floor(place / _DAYS[1]), place % _DAYS[1], F.lit(_DAYS[0]), F.lit(_DAYS[1]), key, tweak)
    new = lambda d: F.date_format(F.date_add(F.lit("1900-01-01").cast("date"), (span * size + d["l"] * _DAYS[1] + d["r"]).cast("int")), "yyyy-MM-dd")
    in_form = lambda t: F.when(form == "yyyy-MM-dd", t).otherwise(
        F.concat(F.substring(t, 9, 2), F.substring(value, 3, 1), F.substring(t, 6, 2), F.substring(value, 3, 1), F.substring(t, 1, 4))
    )
    day_first = F.when(span.between(*_SPANS), _bound(_bound(done, new), in_form))
    return day_first.when(value.contains("/") & day.isNull(), _month_first(value, key)).otherwise(value)


def _social(value: Column, key: str) -> Column:
    valid = ~value.rlike("^(000|666|9)|-00-|-0000$")
    part = lambda at, n: F.substring(value, at, n).cast("int")
    area = part(1, 3) - F.when(part(1, 3) > 666, 2).otherwise(1)
    done = feistel(area, (part(5, 2) - 1) * _SERIALS + part(8, 4) - 1, F.lit(_AREAS), F.lit(_GROUPS * _SERIALS), key, F.lit("social"))
    shown = lambda d: F.concat_ws(
        "-", F.lpad((d["l"] + F.when(d["l"] < 665, 1).otherwise(2)).cast("string"), 3, "0"),
        F.lpad((F.floor(d["r"] / _SERIALS) + 1).cast("string"), 2, "0"), F.lpad((d["r"] % _SERIALS + 1).cast("string"), 4, "0"),
    )
    return F.when(valid, _bound(done, shown)).otherwise(value)


def _card(value: Column, key: str) -> Column:
    digits = F.regexp_replace(value, r"\D", "")
    body = F.substr(digits, F.lit(1), F.length(digits) - 1)
    with_check = lambda b: F.concat(b, ((10 - _luhn(F.concat(b, F.lit("0"))) % 10) % 10).cast("string"))
    new = _bound(_bound(_symbols(body, 10, key, F.lit("card")), with_check), lambda s: _filled(value, r"\d", s))
    return F.when(_luhn(digits) % 10 == 0, new).otherwise(value)


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of a value in one of ``FORMATS``; a value that fails its format's check is returned as it is."""
    make = {
        "email": _email, "secret": lambda v, k: _permuted_form(v, "[0-9a-fA-F]", 16, k, "secret"),
        "phone": _phone, "address": _address, "date": _date, "social": _social, "card": _card,
    }
    out = F.when(value.contains("@"), _email(value, key))
    for kind, pattern in list(FORMATS.items())[1:]:
        out = out.when(value.rlike(f"^(?:{pattern})$"), make[kind](value, key))
    return out.otherwise(value)


def pseudonymize(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with the values in ``text`` replaced, and ``n_replaced``: how many changed.

    Texts without such values, null and empty ones stay as they are. Any other
    columns and repeated rows pass through; a column named ``n_replaced`` is
    overwritten.
    """
    # digits or @ are in every format, and few texts have either
    may = F.coalesce(F.col(text).rlike("[0-9@]"), F.lit(False))
    found = F.when(may, F.regexp_extract_all(text, F.lit(_ANY), F.lit(0))).otherwise(F.array().cast("array<string>"))
    new = F.transform("__found", lambda v: pseudonym(v, key))
    woven = F.array_join(F.zip_with(F.split(text, _ANY), "__new", lambda t, v: F.concat(t, F.coalesce(v, F.lit("")))), "")
    changed = F.size(F.filter(F.zip_with("__found", "__new", lambda a, b: a != b), lambda x: x))
    return (
        docs.withColumn("__found", found).withColumn("__new", new)
        .withColumn("n_replaced", changed)
        .withColumn(text, F.when(F.col("n_replaced") > 0, woven).otherwise(F.col(text)))
        .drop("__found", "__new")
    )
