"""Pseudonyms for personal data that keep the format and stay linked.

Payment card numbers (with a valid check digit), phone and US social security
numbers, IP addresses and dates are permuted by a keyed Feistel network within
their own format: a card stays a valid card, a date a date, and equal values get
equal pseudonyms in every document. Mail names and credentials, which have no numeric format,
get a keyed digest of the same length. Everything is built-in expressions.
"""

from __future__ import annotations

from secrets import token_hex

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termlens.llm.texts import let
from termlens.sources.tables import read_table

MAIL = r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
CREDENTIAL = (r"(?<![A-Za-z0-9])AKIA[A-Z0-9]{16}(?![A-Za-z0-9])"
              r"|(?<![A-Za-z])(?i:password|passwd|secret|token|api_?key)\s?[=:]\s?\"?[A-Za-z0-9_+/-]{8,}")
# Four numbers after a word such as "version" are no address.
IPV4 = r"(?<!(?i:version|release|build|firmware|\bv)[ .:]{0,2})(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)"
GROUP = "[0-9A-Fa-f]{1,4}"
# At least one digit, as names in programs are written with "::" too.
IPV6 = (rf"(?<![\w:.])(?=[A-Fa-f:]*\d)(?:(?:{GROUP}:){{7}}{GROUP}|(?:{GROUP}(?::{GROUP}){{0,5}})?::(?:{GROUP}(?::{GROUP}){{0,5}})?(?<=[0-9A-Fa-f]))(?![\w:]|\.\d)")
SOCIAL = r"(?<![\w-])\d{3}-\d\d-\d{4}(?![\w-])"
DATE = r"(?<![\d/.-])(?:\d{4}-\d\d-\d\d|\d{1,2}/\d{1,2}/\d{4}|\d\d\.\d\d\.\d{4})(?![\d/-])"
PHONE = r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?\(\d{3}\)[ .-]?\d{3}[ .-]\d{4}(?!\d)|(?<![\w+])\+\d{1,3}(?:[ .-]?\d{2,4}){2,4}(?!\d)"
# Without country code or brackets: 555-123-4567, and numbers that start with 0 in the usual groups.
PLAIN_PHONE = (r"(?<![\w+])(?<!\d[./-])(?:(?:1[ .-])?[2-9]\d\d(?:-\d{3}-|\.\d{3}\.| \d{3} )\d{4}"
               r"|0\d{1,4}[ /-]\d{5,8}|0\d(?:[ .]\d\d){4}|0\d{2,4} \d{3,4} \d{3,4})(?![\w/-])")
CARD = r"(?<![\w.-])\d(?:[ -]?\d){12,18}(?![\w-])"
PERSONAL = "|".join([MAIL, CREDENTIAL, DATE, SOCIAL, IPV6, IPV4, PHONE, PLAIN_PHONE, CARD])
ROUNDS = 8
KEY_SETTING = "spark.termlens.pseudonymKey"
DAYS = 270  # dates move within spans of 270 * 270 days


def keyed(key: str, *parts: Column | str) -> Column:
    """A hexadecimal digest of ``parts`` under ``key``."""
    return F.sha2(F.concat_ws("|", F.lit(key), *parts), 256)


def permute(key: str, kind: str, high: Column, low: Column, highs: Column, lows: Column) -> tuple[Column, Column]:
    """A keyed permutation of the pairs below ``highs`` and ``lows``, by an even number of Feistel rounds."""
    def turn(s: Column, i: Column) -> Column:
        shift = F.conv(F.substring(keyed(key, F.lit(kind), i.cast("string"), s["b"].cast("string")), 1, 15), 16, 10).cast("long")
        return F.struct(s["b"].alias("a"), F.pmod(s["a"] + shift, s["of_a"]).alias("b"),
                        s["of_b"].alias("of_a"), s["of_a"].alias("of_b"))

    start = F.struct(*[x.cast("long").alias(n) for x, n in ((high, "a"), (low, "b"), (highs, "of_a"), (lows, "of_b"))])
    done = F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn)
    return done["a"], done["b"]


def permute_digits(key: str, kind: str, digits: Column) -> Column:
    """A string of up to 36 digits as another of the same length."""
    size = F.length(digits)
    left = F.floor(size / 2).cast("int")
    tens = lambda n: F.rpad(F.lit("1"), n + 1, "0").cast("long")
    high, low = permute(key, kind, F.coalesce(F.left(digits, left).try_cast("long"), F.lit(0)),
                        F.right(digits, size - left), tens(left), tens(size - left))
    return F.concat(F.when(left > 0, F.lpad(high.cast("string"), left, "0")).otherwise(""),
                    F.lpad(low.cast("string"), size - left, "0"))


def only_digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def digit_sum(digits: Column) -> Column:
    """The Luhn sum of digits whose last one is the check digit."""
    each = F.split(F.reverse(digits), "")
    counted = F.transform(each, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        F.floor(d.cast("int") * 2 / 10).cast("int") + d.cast("int") * 2 % 10))
    return F.aggregate(counted, F.lit(0), lambda s, d: s + d)


def refill(pattern: Column, digits: Column) -> Column:
    """``pattern`` with its digits replaced, in order, by ``digits``."""
    return F.array_join(F.transform(F.split(pattern, ""), lambda c, i: F.when(
        c.rlike(r"^\d$"), F.substr(digits, F.length(only_digits(F.left(pattern, i + 1))), F.lit(1))).otherwise(c)), "")


def card_pseudonym(key: str, card: Column) -> Column:
    digits = only_digits(card)
    body = permute_digits(key, "card", F.left(digits, F.length(digits) - 1))
    check = F.pmod(-digit_sum(F.concat(body, F.lit("0"))), F.lit(10))
    return F.when(digit_sum(digits) % 10 == 0, refill(card, F.concat(body, check.cast("string")))).otherwise(card)


def phone_pseudonym(key: str, phone: Column) -> Column:
    """The country code or a leading 0 stays; the last seven to ten digits move."""
    digits = only_digits(phone)
    moved = F.least(F.lit(10), F.length(digits) - F.when(phone.rlike("^[+0]"), 1).otherwise(0))
    return refill(phone, F.concat(F.left(digits, F.length(digits) - moved), permute_digits(key, "phone", F.right(digits, moved))))


def address_pseudonym(key: str, address: Column) -> Column:
    part = lambda i: F.split_part(address, F.lit("."), F.lit(i)).cast("long")
    size = F.lit(65536)
    high, low = permute(key, "ipv4", part(1) * 256 + part(2), part(3) * 256 + part(4), size, size)
    return F.concat_ws(".", *[x.cast("int").cast("string") for x in (F.floor(high / 256), high % 256, F.floor(low / 256), low % 256)])


def long_address_pseudonym(key: str, address: Column) -> Column:
    """An IPv6 address, written out in full. Its network and its last four groups are permuted apart."""
    halves = F.split(F.lower(address), "::")
    groups = lambda half: F.filter(F.split(half, ":"), lambda g: g != "")
    first, last = groups(F.get(halves, 0)), groups(F.coalesce(F.get(halves, 1), F.lit("")))
    full = F.concat(first, F.array_repeat(F.lit("0"), 8 - F.size(first) - F.size(last)), last)
    number = lambda all_groups, i: F.conv(F.concat(*[F.lpad(F.get(all_groups, i + k), 4, "0") for k in (0, 1)]), 16, 10).cast("long")
    size = F.lit(2 ** 32)

    def written(all_groups: Column) -> Column:
        moved = [x for i in (0, 4) for x in permute(key, f"ipv6-{i}", number(all_groups, i), number(all_groups, i + 2), size, size)]
        return F.concat_ws(":", *[F.lower(F.hex(part.cast("long"))) for x in moved for part in (F.floor(x / 65536), x % 65536)])

    return let(full, written)


def date_pseudonym(key: str, date: Column) -> Column:
    """A date in the same format; what is no date stays. With slashes, the day comes first only where it can't be second."""
    out = date
    for shape, form in ((r"^\d{4}-", "yyyy-MM-dd"), (r"^\d\d?/", "M/d/yyyy"), (r"^(?:1[3-9]|[23]\d)/", "d/M/yyyy"),
                        (r"^\d\d/\d\d/", "MM/dd/yyyy"), (r"^(?:1[3-9]|[23]\d)/\d\d/", "dd/MM/yyyy"), (r"^\d\d\.", "dd.MM.yyyy")):
        day = F.unix_date(F.try_to_timestamp(date, F.lit(form)).cast("date"))
        place = F.pmod(day, F.lit(DAYS * DAYS))
        high, low = permute(key, "date", F.floor(place / DAYS), place % DAYS, F.lit(DAYS), F.lit(DAYS))
        moved = F.date_format(F.date_from_unix_date((day - place + high * DAYS + low).cast("int")), form)
        out = F.when(date.rlike(shape), F.coalesce(moved, date)).otherwise(out)
    return out


def pseudonym(key: str, value: Column) -> Column:
    """The pseudonym of one found value; what fails its check stays as it is."""
    whole = lambda pattern: value.rlike(rf"^(?:{pattern})$")
    at = F.instr(value, "@")
    hidden = F.regexp_extract(value, r"([A-Za-z0-9_+/-]{8,})$", 1)
    long_digest = F.repeat(keyed(key, hidden), F.ceil(F.length(hidden) / 64).cast("int"))
    return (F.when(at > 0, F.concat(F.left(keyed(key, F.left(value, at - 1)), F.least(at - 1, F.lit(64))),
                                    F.substr(value, at)))
            .when(whole(DATE), date_pseudonym(key, value))
            .when(value.rlike(r"^\d{3}-\d\d-\d{4}$"), refill(value, permute_digits(key, "social", only_digits(value))))
            .when(value.rlike("^[0-9A-Fa-f:]*:[0-9A-Fa-f:]*$"), long_address_pseudonym(key, value))
            .when(whole(IPV4), address_pseudonym(key, value))
            .when(value.rlike(r"^[+(]") | whole(PLAIN_PHONE), phone_pseudonym(key, value))
            .when(value.rlike(r"^\d"), card_pseudonym(key, value))
            .otherwise(F.concat(F.left(value, F.length(value) - F.length(hidden)), F.left(long_digest, F.length(hidden)))))


def pseudonymize(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """Replace personal data in ``text_col`` and add ``n_replaced``, the number of values that changed.

    The whole text is read. A null text stays null.
    """
    text = F.col(text_col)
    pieces = F.split(text, PERSONAL, -1)
    replaced = let(F.regexp_extract_all(text, F.lit(PERSONAL), F.lit(0)), lambda found: let(
        F.transform(found, lambda v: pseudonym(key, v)), lambda new: F.struct(
            F.size(F.filter(F.zip_with(found, new, lambda a, b: a != b), lambda x: x)).cast("long").alias("n"),
            F.array_join(F.transform(pieces, lambda p, i: F.concat(p, F.coalesce(F.get(new, i), F.lit("")))), "").alias("text"))))
    # Every kind of personal data holds a digit, an "@" or an assignment.
    return (docs.withColumn("__new", F.when(text.rlike("[0-9@=:]"), replaced))
            .withColumn("n_replaced", F.coalesce("__new.n", F.lit(0).cast("long")))
            .withColumn(text_col, F.coalesce("__new.text", text)).drop("__new"))


def pseudonym_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text with pseudonyms, and how many values were replaced.

    The secret key is the session's setting ``spark.termlens.pseudonymKey``.
    Without one a random key is drawn, so that values are linked within this
    result but not with those of other runs.
    """
    key = spark.conf.get(KEY_SETTING, None) or token_hex(32)
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return pseudonymize(docs, key).select("doc_id", "n_replaced", "text")
