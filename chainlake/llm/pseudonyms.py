"""Format-preserving pseudonyms: numbers and dates are permuted within their format under a key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlake.llm.common import bind

CARD = r"(?<![\d.+])(?:\d{4}([ -]?)\d{4}\1\d{4}\1\d{4}|\d{4}(?<cs>[ -])\d{6}\k<cs>\d{5}|\d{13,19})(?![\d.]?\d)"
PHONE = r"(?<![\d+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)"
ADDRESS = r"(?<![\d.])\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}(?!\.?\d)"
DATE = r"(?<![\d-])\d{4}-\d{2}-\d{2}(?![\d-])"
#: Day and month before the year; with slashes the month comes first wherever it can.
WRITTEN_DATE = r"(?<![\d./-])\d{1,2}(?<ds>[./])\d{1,2}\k<ds>\d{4}(?![\d/]|\.\d)"
#: Phone numbers of any country that begin with its code.
ABROAD = r"(?<![\d+])\+[1-9]\d{0,2}(?:[ .-]?\(?\d{1,8}\)?){2,6}(?!\d)"
ACCOUNT = r"(?<![A-Za-z0-9])[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])"
SOCIAL = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
LONG_ADDRESS = r"(?<![\w:])(?:[0-9A-Fa-f]{1,4}:){1,7}(?:(?::[0-9A-Fa-f]{1,4}){1,6}|[0-9A-Fa-f]{1,4})(?![\w:])"
EMAIL = r"(?<![\p{L}\p{N}_.%+-])[\p{L}\p{N}_.%+-]{1,64}+@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){1,8}"
#: Everything that may be personal, in one pattern; each match is validated before it is changed.
ANY = "|".join([EMAIL, ACCOUNT, CARD, SOCIAL, PHONE, ABROAD, ADDRESS, LONG_ADDRESS, DATE, WRITTEN_DATE])
ROUNDS = 8


def feistel(left: Column, right: Column, m: Column | int, n: Column | int, key: str, kind: str) -> Column:
    """Keyed one-to-one map of the pairs (0..m-1, 0..n-1) onto themselves, as a struct ``a``, ``b``.

    Each round adds a keyed digest of one half to the other, modulo the size of the half it
    changes, and swaps them; eight rounds leave the halves where they were.
    """
    m, n = (F.lit(x).cast("long") if isinstance(x, int) else x.cast("long") for x in (m, n))
    start = F.struct(left.cast("long").alias("a"), right.cast("long").alias("b"), m.alias("m"), n.alias("n"))

    def step(s: Column, i: Column) -> Column:
        digest = F.sha2(F.concat_ws("/", F.lit(key), F.lit(kind), i, s["m"], s["n"], s["b"]), 256)
        mixed = F.pmod(s["a"] + F.conv(F.substring(digest, 1, 15), 16, 10).cast("long"), s["m"])
        return F.struct(s["b"].alias("a"), mixed.alias("b"), s["n"].alias("m"), s["m"].alias("n"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step)


def permuted_digits(digits: Column, key: str, kind: str) -> Column:
    """A string of 2 to 18 digits under the key; the length stays, leading zeros included."""
    size = F.char_length(digits)
    half = F.floor(size / 2).cast("int")
    power = lambda k: F.rpad(F.lit("1"), k + 1, "0").cast("long")
    moved = feistel(F.substr(digits, F.lit(1), half), F.substr(digits, half + 1), power(half), power(size - half), key, kind)
    return bind(moved, lambda x: F.concat(F.lpad(x["a"].cast("string"), half, "0"), F.lpad(x["b"].cast("string"), size - half, "0")))


def luhn_sum(digits: Column) -> Column:
    """Luhn sum of a string of digits whose last one is the check digit."""
    places = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(places, F.lit(0), lambda a, b: a + b)


def account_remainder(account: Column) -> Column:
    """Remainder modulo 97 of an account number without blanks: its first four characters go last, and letters count from 10."""
    moved = F.concat(F.substr(account, F.lit(5)), F.substring(account, 1, 4))
    value = lambda c: F.when(c.rlike("[0-9]"), c.try_cast("int")).otherwise(F.ascii(c) - 55)
    return F.aggregate(F.split(moved, ""), F.lit(0), lambda r, c: (F.when(value(c) > 9, r * 100).otherwise(r * 10) + value(c)) % 97)


def moved_account(account: Column, key: str) -> Column:
    """An account number without blanks whose last digits, 18 at most, are permuted, with check digits to match."""
    country, own = F.substring(account, 1, 2), F.substr(account, F.lit(5))

    def renumbered(digits: Column) -> Column:
        most = F.least(F.char_length(digits), F.lit(18))
        return F.concat(F.substr(digits, F.lit(1), F.char_length(digits) - most), permuted_digits(F.substr(digits, F.char_length(digits) - most + 1), key, "account"))

    filled = bind(refilled(own, renumbered(F.regexp_replace(own, r"\D", ""))), lambda x: x)
    return bind(filled, lambda x: F.concat(country, F.lpad((98 - account_remainder(F.concat(country, F.lit("00"), x))).cast("string"), 2, "0"), x))


def refilled(template: Column, digits: Column) -> Column:
    """``template`` with its digits replaced, in order, by ``digits``."""
    gaps = F.split(template, r"\d", -1)
    return F.array_join(F.zip_with(gaps, F.split(digits, ""), lambda gap, d: F.concat(F.coalesce(gap, F.lit("")), F.coalesce(d, F.lit("")))), "")


def pseudonym(found: Column, key: str) -> Column:
    """The pseudonym of one match of ``ANY``; a match that fails its validation stays as it is.

    Cards need a right check digit and get one; the four parts of network addresses are at most 255 and
    stay so; dates exist and fall anywhere from 1800 to 2199 (a full cycle of the calendar, whose
    days split evenly into 189 times 773); phone numbers keep their country code and separators; bank accounts have a remainder of 1 modulo 97 and keep it, with
    their country, letters and any digits before the last 18; social security numbers are of ranges in use. E-mail addresses and
    network addresses with colons have no fixed set of values and get a keyed digest instead.
    """
    digits = F.regexp_replace(found, r"\D", "")
    payload = lambda d: F.substr(d, F.lit(1), F.char_length(d) - 1)

    def card(d: Column) -> Column:
        moved = permuted_digits(payload(d), key, "card")
        return bind(moved, lambda p: F.concat(p, ((10 - luhn_sum(F.concat(p, F.lit("0"))) % 10) % 10).cast("string")))

    parts = F.transform(F.split(found, r"\."), lambda x: x.try_cast("int"))
    part = lambda i: F.get(parts, F.lit(i))
    moved_address = bind(
        feistel(part(0) * 256 + part(1), part(2) * 256 + part(3), 65536, 65536, key, "address"),
        lambda x: F.concat_ws(".", *[F.pmod(F.floor(x[h] / d), F.lit(256)) for h in ("a", "b") for d in (256, 1)]),
    )
    first_day = F.lit("1800-01-01").cast("date")
    day_of = lambda text: F.datediff(text.try_cast("date"), first_day)
    moved_day = lambda day: bind(
        feistel(F.floor(day / 773), F.pmod(day, F.lit(773)), 189, 773, key, "date"),
        lambda x: F.date_add(first_day, (x["a"] * 773 + x["b"]).cast("int")).cast("string"),
    )
    in_cycle = lambda day: (day >= 0) & (day < 146_097)
    written = F.split(found, "[./]")
    month_first = found.contains("/") & (F.get(written, F.lit(0)).try_cast("int") <= 12)
    two = lambda i: F.lpad(F.get(written, F.when(month_first, F.lit(i)).otherwise(F.lit(1 - i))), 2, "0")
    written_day = day_of(F.concat_ws("-", F.get(written, F.lit(2)), two(0), two(1)))

    def as_written(date: Column) -> Column:
        part = lambda i, n: F.substring(date, i, n)
        mark = F.when(found.contains("/"), "/").otherwise(".")
        return F.when(month_first, F.concat(part(6, 2), mark, part(9, 2), mark, part(1, 4))).otherwise(F.concat(part(9, 2), mark, part(6, 2), mark, part(1, 4)))

    plain = F.replace(found, F.lit(" "), F.lit(""))
    group = lambda i, n: F.substring(digits, i, n).try_cast("int")
    area = group(1, 3) - F.when(group(1, 3) > 666, 2).otherwise(1)
    is_social = (group(1, 3) > 0) & (group(1, 3) != 666) & (group(1, 3) < 900) & (group(4, 2) > 0) & (group(6, 4) > 0)
    number_of = lambda x, n: F.lpad(x.cast("string"), n, "0")
    social = bind(
        feistel(area * 99 + group(4, 2) - 1, group(6, 4) - 1, 898 * 99, 9999, key, "social"),
        lambda x: bind(
            F.floor(x["a"] / 99) + 1, lambda a: F.concat_ws("-", number_of(a + (a > 665).cast("int"), 3), number_of(x["a"] % 99 + 1, 2), number_of(x["b"] + 1, 4))
        ),
    )
    interface = F.sha2(F.concat_ws("/", F.lit(key), F.lit("interface"), F.lower(found)), 256)
    long_address = F.concat_ws(":", F.lit("fd00"), *(F.substring(interface, 1 + 4 * i, 4) for i in range(7)))
    code = F.regexp_extract(found, r"^\+\d{1,3}(?=\D)", 0)
    number = F.substr(found, F.char_length(code) + 1)
    phone = F.concat(code, refilled(number, permuted_digits(F.regexp_replace(number, r"\D", ""), key, "phone")))
    name = F.lpad(F.conv(F.substring(F.sha2(F.concat_ws("/", F.lit(key), F.lit("email"), F.lower(found)), 256), 1, 13), 16, 10), 16, "0")
    is_all = lambda pattern: found.rlike(f"^(?:{pattern})$")
    return (
        F.when(found.contains("@"), F.concat(F.lit("user"), name, F.lit("@example.com")))
        .when(is_all(ACCOUNT), F.when(account_remainder(plain) == 1, refilled(found, F.regexp_replace(moved_account(plain, key), r"\D", ""))).otherwise(found))
        .when(is_all(SOCIAL), F.when(is_social, social).otherwise(found))
        .when(is_all(DATE), F.when(in_cycle(day_of(found)), moved_day(day_of(found))).otherwise(found))
        .when(is_all(WRITTEN_DATE), F.when(in_cycle(written_day), as_written(moved_day(written_day))).otherwise(found))
        .when(is_all(ADDRESS), F.when(F.array_max(parts) <= 255, moved_address).otherwise(found))
        .when(is_all(CARD), F.when(luhn_sum(digits) % 10 == 0, refilled(found, card(digits))).otherwise(found))
        .when(is_all(LONG_ADDRESS), F.when(found.contains("::") | (F.size(F.split(found, ":")) == 8), long_address).otherwise(found))
        .when(is_all(PHONE) | F.char_length(digits).between(8, 15), phone)
        .otherwise(found)
    )


def pseudonymise(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Texts in which cards, bank accounts, social security and phone numbers, network addresses, dates and e-mail addresses are pseudonyms.

    The same value has the same pseudonym in every document under one ``key``, and no two values of
    a format share one, but for dates with slashes, of which some may be read in two ways. Rows that repeat an id are treated one by
    one; an empty table gives no rows. Returns ``id_col, text, n_replaced``; null texts stay null. All other text,
    white space included, is untouched.
    """
    text = F.col("_text")
    parts = F.struct(F.split(text, ANY, -1).alias("gaps"), F.transform(F.regexp_extract_all(text, F.lit(ANY), F.lit(0)), lambda x: F.struct(x.alias("old"), pseudonym(x, key).alias("new"))).alias("found"))
    joined = bind(
        parts,
        lambda p: F.struct(
            F.array_join(F.zip_with(p["gaps"], p["found"], lambda gap, x: F.concat(gap, F.coalesce(x["new"], F.lit("")))), "").alias("text"),
            F.size(F.filter(p["found"], lambda x: x["old"] != x["new"])).alias("n"),
        ),
    )
    rows = docs.select(F.col(id_col), F.col(text_col).alias("_text"))
    done = rows.withColumn("_r", F.when(text.rlike(r"\d{4}|\d\.\d|@|\+\d|[0-9A-Fa-f]:|[A-Z]{2}\d\d "), joined).otherwise(F.struct(text.alias("text"), F.lit(0).alias("n"))))
    return done.select(id_col, F.col("_r.text").alias("text"), F.col("_r.n").cast("long").alias("n_replaced"))
