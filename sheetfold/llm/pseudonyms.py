"""Format-preserving pseudonyms for personal numbers, dates, addresses and keys in texts.

A value is split in two numbers, and a keyed Feistel network permutes the pairs within their range:
a card number becomes another number of that length with an equally right or wrong check digit, a
date another date, an IP address another address. The permutation is one to one and the same in all
documents, so equal values stay equal and different ones different. Letters of mail addresses and
hexadecimal keys, which have no such range, are drawn from a keyed digest of the value. Long numbers are
personal only if their check digits are right; order numbers and the like stay as they are.

Everything is a DataFrame expression. The key is part of the query plan: keep plans and event logs
as safe as the key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 6
FIRST_DAY, DAYS = "1900-01-01", (17, 4297)  # 200 years, as a product of two ranges

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
FORMS = {
    "mail": r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
    "ip": rf"(?<![\w.]){_OCTET}(?:\.{_OCTET}){{3}}(?![\w]|\.\d)",
    "date": r"(?<![\w./-])(?:\d{4}-\d{2}-\d{2}|\d{2}\.\d{2}\.\d{4}|\d{2}/\d{2}/\d{4})(?![\w/-]|\.\d)",
    "iban": r"(?<!\w)[A-Z]{2}\d{2} ?[A-Z0-9]{4}(?: ?\d{4}){1,6}(?: ?\d{1,4})?(?!\w)",
    "social": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "phone": r"(?<![\w+])(?:\+\d{1,3}[ .-]?(?:\(\d{2,4}\)|\d{2,4})(?:[ .-]?\d{2,4}){2,3}|\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4})(?!\w)",
    "number": r"(?<![\w])\d(?:[ -]?\d){12,18}(?!\w)",
    "key": r"(?<![\w])[0-9A-Fa-f]{32,}+(?!\w)",
}
PATTERN = "|".join(FORMS.values())


def _digest(key: str, *parts) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), *parts), 256)


def _letters(key: str, kind: str, value: Column, n: Column) -> Column:
    """``n`` hexadecimal letters that follow from the value: numbered digests of its digest, one after the other."""

    def extend(seed: Column) -> Column:
        blocks = F.sequence(F.lit(0), F.floor((n - 1) / 64).cast("int"))
        return F.substr(F.array_join(F.transform(blocks, lambda i: _digest(key, seed, i.cast("string"))), ""), F.lit(1), n)

    return F.transform(F.array(_digest(key, F.lit(kind), F.lower(value))), extend)[0]


def permute(a: Column, b: Column, range_a: Column, range_b: Column, key: str, tweak) -> Column:
    """Struct (a, b) of the permuted pair; each round adds a keyed number made from one half to the other."""

    def turn(s: Column, r: Column) -> Column:
        odd = r % 2 == 1
        digest = _digest(key, tweak, r.cast("string"), F.when(odd, s["b"]).otherwise(s["a"]).cast("string"))
        number = F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")
        return F.struct(
            F.when(odd, (s["a"] + number % range_a) % range_a).otherwise(s["a"]).alias("a"),
            F.when(odd, s["b"]).otherwise((s["b"] + number % range_b) % range_b).alias("b"),
        )

    start = F.struct(a.cast("long").alias("a"), b.cast("long").alias("b"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn)


def _digits(digits: Column, key: str, tweak: str) -> Column:
    """Another digit string of the same length, of two digits at least."""
    n = F.length(digits)
    left = F.floor(n / 2).cast("int")
    ranges = [F.pow(F.lit(10), k).cast("long") for k in (left, n - left)]
    halves = permute(F.substr(digits, F.lit(1), left), F.substr(digits, left + 1), *ranges, key, F.concat(F.lit(tweak), n.cast("string")))
    return F.transform(
        F.array(halves), lambda h: F.concat(F.lpad(h["a"].cast("string"), left, F.lit("0")), F.lpad(h["b"].cast("string"), n - left, F.lit("0")))
    )[0]


def _luhn(payload: Column) -> Column:
    """Sum that a check digit brings to a multiple of ten."""
    digits = F.transform(F.split(F.reverse(payload), ""), lambda d, i: F.when(i % 2 == 0, 2 * d.cast("int")).otherwise(d.cast("int")))
    return F.aggregate(digits, F.lit(0), lambda s, d: s + F.when(d > 9, d - 9).otherwise(d))


def _number(value: Column, digits: Column, key: str) -> Column:
    """A number with a right check digit becomes another such number; any other stays."""
    payload, check = F.substr(digits, F.lit(1), F.length(digits) - 1), F.right(digits, F.lit(1)).cast("int")
    new = F.transform(
        F.array(_digits(payload, key, "number")), lambda new: F.concat(new, F.pmod(-_luhn(new), F.lit(10)).cast("string"))
    )[0]
    return F.when((check + _luhn(payload)) % 10 == 0, _refill(value, new)).otherwise(value)


def _remainder(account: Column) -> Column:
    """The remainder by 97 of an account number whose letters count as 10 to 35."""

    def add(r: Column, c: Column) -> Column:
        return F.when(c.rlike("[0-9]"), (r * 10 + F.ascii(c) - 48) % 97).otherwise((r * 100 + F.ascii(c) - 55) % 97)

    return F.aggregate(F.split(account, ""), F.lit(0), add)


def _iban(value: Column, key: str) -> Column:
    """A valid account number of the same country and bank letters; an invalid one stays."""
    compact = F.regexp_replace(value, " ", "")
    account, country = F.substr(compact, F.lit(5)), F.substr(compact, F.lit(1), F.lit(2))

    def checked(digits: Column) -> Column:
        check = 98 - _remainder(F.concat(_refill(account, digits), country, F.lit("00")))
        return F.concat(F.lpad(check.cast("string"), 2, "0"), digits)

    digits = F.transform(F.array(_digits(F.regexp_replace(account, "[^0-9]", ""), key, "iban")), checked)[0]
    valid = _remainder(F.concat(account, F.substr(compact, F.lit(1), F.lit(4)))) == 1
    return F.when(valid, _refill(value, digits)).otherwise(value)


def _refill(value: Column, digits: Column) -> Column:
    """The value with its digits replaced one by one, separators staying where they are."""

    def put(s: Column, c: Column) -> Column:
        is_digit = c.rlike("[0-9]")
        return F.struct(
            F.concat(s["text"], F.when(is_digit, F.substr(digits, s["i"], F.lit(1))).otherwise(c)).alias("text"),
            (s["i"] + is_digit.cast("int")).alias("i"),
        )

    return F.aggregate(F.split(value, ""), F.struct(F.lit("").alias("text"), F.lit(1).alias("i")), put, lambda s: s["text"])


def _date(value: Column, form: str, key: str) -> Column:
    day = F.datediff(F.try_to_timestamp(value, F.lit(form)).cast("date"), F.lit(FIRST_DAY).cast("date"))
    a, b = (F.lit(n) for n in DAYS)
    moved = permute(F.floor(day / b), day % b, a, b, key, F.lit("date"))
    new = F.transform(F.array(moved), lambda m: F.date_add(F.lit(FIRST_DAY).cast("date"), (m["a"] * DAYS[1] + m["b"]).cast("int")))[0]
    return F.when(day.between(0, DAYS[0] * DAYS[1] - 1), F.date_format(new, form)).otherwise(value)


def _ip(value: Column, key: str) -> Column:
    part = F.transform(F.split(value, r"\."), lambda x: x.cast("long"))
    pair = permute(part[0] * 256 + part[1], part[2] * 256 + part[3], F.lit(65536), F.lit(65536), key, F.lit("ip"))
    return F.transform(
        F.array(pair),
        lambda p: F.concat_ws(".", *(x.cast("int").cast("string") for h in ("a", "b") for x in (F.floor(p[h] / 256), p[h] % 256))),
    )[0]


def _mail(value: Column, key: str) -> Column:
    """Letters for the name of the mailbox, of its length; the domain stays."""
    name = F.substring_index(value, "@", 1)
    letters = F.translate(_letters(key, "mail", value, F.greatest(F.length(name), F.lit(8))), "0123456789", "ghijklmnop")
    return F.concat(letters, F.lit("@"), F.substring_index(value, "@", -1))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one value that ``PATTERN`` matches."""

    def form(name: str) -> Column:
        return value.rlike(f"^(?:{FORMS[name]})$")

    digits = F.regexp_replace(value, "[^0-9]", "")
    country = F.length(F.regexp_extract(value, r"^\+(\d{1,3})[ (.-]", 1))
    phone = F.concat(F.substr(digits, F.lit(1), country), _digits(F.substr(digits, country + 1), key, "phone"))
    hexadecimal = _letters(key, "key", value, F.length(value))
    return (
        F.when(form("mail"), _mail(value, key))
        .when(form("ip"), _ip(value, key))
        .when(value.rlike(r"^\d{4}-\d\d-\d\d$"), _date(value, "yyyy-MM-dd", key))
        .when(value.rlike(r"^\d\d\.\d\d\.\d{4}$"), _date(value, "dd.MM.yyyy", key))
        .when(value.rlike(r"^\d\d/\d\d/\d{4}$"), _date(value, "MM/dd/yyyy", key))
        .when(form("phone"), _refill(value, phone))
        .when(form("iban"), _iban(value, key))
        .when(form("social"), _refill(value, _digits(digits, key, "social")))
        .when(form("number"), _number(value, digits, key))
        .when(value.rlike("^[0-9]+$"), F.translate(hexadecimal, "abcdef", "012345"))
        .otherwise(F.when(value == F.upper(value), F.upper(hexadecimal)).otherwise(hexadecimal))
    )


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """The documents with every personal value in ``text`` replaced, and ``n_values``, how many there were.

    All other columns stay; a given ``n_values`` is replaced. A null text stays null with 0 values; texts without such values stay as they are.
    """
    found = docs.withColumn("_values", F.coalesce(F.regexp_extract_all("text", F.lit(PATTERN), F.lit(0)), F.array().cast("array<string>")))
    new = F.transform("_values", lambda v: pseudonym(v, key))
    found = found.withColumn("_new", F.when(F.size("_values") > 0, new))
    between = F.split("text", PATTERN, -1)
    whole = F.array_join(F.transform(F.arrays_zip(between.alias("a"), F.col("_new").alias("b")), lambda x: F.concat(x["a"], F.coalesce(x["b"], F.lit("")))), "")
    text = F.when(F.size("_values") > 0, whole).otherwise(F.col("text"))
    changed = F.filter(F.zip_with("_values", F.coalesce("_new", F.array().cast("array<string>")), lambda a, b: a != b), lambda x: x)
    return found.withColumns({"text": text, "n_values": F.size(changed).cast("long")}).drop("_values", "_new")
