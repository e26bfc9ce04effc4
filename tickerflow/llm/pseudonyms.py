"""Format-preserving pseudonyms for numbers and dates that point to a person.

Card numbers, phone numbers, network addresses and dates are recognised by their
form, validated, and replaced by a keyed permutation of all values of the same form:
a Feistel network, whose rounds shift one half by a keyed hash of the other.  Equal
values get equal pseudonyms in every document, different values different ones, and
nobody can tell the value without the key.  Everything is built-in column expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.llm.corpus import corpus_table

ROUNDS = 8
_DAY, _MONTH = r"(?:0[1-9]|[12]\d|3[01])", r"(?:0[1-9]|1[0-2])"
DATE = rf"(?:\d{{4}}-{_MONTH}-{_DAY}|{_DAY}\.{_MONTH}\.\d{{4}}|{_DAY}/{_MONTH}/\d{{4}})"
LOCAL_PHONE = r"\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4}"
#: How card numbers are grouped, and the longest ones, which begin like a shorter one.
CARD = r"(?:\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}|\d{4}(?:[ -]\d{3}){3}|\d{6}[ -]\d{13}|\d{13,19})(?!\d)"
LONG_CARD = r"\d{4}(?:[ -]\d{4}){3}[ -]\d{3}(?!\d)"
_END, _GROUP_END = r"(?![\w-]|\.\d)", r"(?!\w|\.\d|-(?!\d))"
#: All forms at once: dates, phone numbers, network addresses, and runs of digit groups
#: that may hold cards.  A run ends where a date or phone number begins.  None may stand
#: inside a longer number or word.
FORMS = (
    rf"(?<![\w.+-])(?:(?:{DATE}"
    rf"|\+\d{{1,3}}[ .-]?\(?\d{{2,4}}\)?(?:(?![ .-](?:{DATE}(?!\d)|{CARD}))[ .-]?\d{{2,4}}){{2,3}}"
    rf"|{LOCAL_PHONE}"
    rf"|\d{{1,3}}(?:\.\d{{1,3}}){{3}}){_END}"
    rf"|(?=(?:\d[ -]?){{12}}\d)\d++{_GROUP_END}(?:[ -](?!(?:{DATE}|{LOCAL_PHONE}){_END})\d++{_GROUP_END})*+)"
)
#: A digit group of a run, with the cards that may begin there.
GROUP = rf"(?<!\d)(?=({CARD}|))(?=({LONG_CARD}|))\d+[ -]?"
#: In a run, a letter before a group says that a valid card of 13 (a) to 19 (g) digits begins there.
MARKED = "|".join(rf"{chr(84 + n)}\d(?:[ -]?[a-g]?\d){{{n - 1}}}" for n in range(13, 20))
#: Days from 1800-01-01 to 2199-12-31, a whole cycle of the calendar, as a grid.
FIRST_DAY, DAY_GRID = "1800-01-01", (5411, 27)


def _shift(key: Column, label: str, number: int, half: Column, size: Column | int) -> Column:
    """A keyed number below ``size`` that depends on a round and one half."""
    digest = F.sha2(F.concat_ws("|", key, F.lit(f"{label}{number}"), half.cast("string")), 256)
    return F.pmod(F.conv(F.substring(digest, 1, 15), 16, 10).cast("long"), size)


def permute(left: Column, right: Column, sizes: tuple, key: Column, label: str) -> Column:
    """A keyed permutation of all pairs with ``left`` and ``right`` below ``sizes``."""
    def one(pair: Column, n: int) -> Column:
        a, b = pair["a"], pair["b"]
        return F.struct(F.pmod(a + _shift(key, label, 2 * n, b, sizes[0]), sizes[0]).alias("a"), b.alias("b"))

    def other(pair: Column, n: int) -> Column:
        a, b = pair["a"], pair["b"]
        return F.struct(a.alias("a"), F.pmod(b + _shift(key, label, 2 * n + 1, a, sizes[1]), sizes[1]).alias("b"))

    # Each step reads the one before through a one-element array, so that its value is used, not its formula.
    steps = [step for n in range(ROUNDS // 2) for step in ((one, n), (other, n))]
    start = F.array(F.struct(left.cast("long").alias("a"), right.cast("long").alias("b")))
    return F.get(reduce(lambda pair, s: F.transform(pair, lambda p: s[0](p, s[1])), steps, start), 0)


def permute_digits(digits: Column, key: Column, label: str) -> Column:
    """A digit string of the same length, permuted among all of that length (2 to 36)."""
    half = F.floor(F.length(digits) / 2).cast("int")
    rest = F.length(digits) - half
    sizes = tuple(F.pow(F.lit(10), n).cast("long") for n in (half, rest))
    pair = permute(F.substr(digits, F.lit(1), half), F.substr(digits, half + 1), sizes, F.concat_ws("|", key, F.length(digits)), label)
    return F.get(F.transform(F.array(pair), lambda p: F.concat(F.lpad(p["a"].cast("string"), half, "0"), F.lpad(p["b"].cast("string"), rest, "0"))), 0)


def luhn_digit(digits: Column) -> Column:
    """The check digit that makes ``digits`` followed by it a valid card number."""
    at = F.sequence(F.lit(1), F.length(digits))
    doubled = F.transform(at, lambda i: F.substr(digits, i, F.lit(1)).cast("int") * F.when((F.length(digits) - i) % 2 == 0, 2).otherwise(1))
    total = F.aggregate(doubled, F.lit(0), lambda sum_, d: sum_ + d - F.when(d > 9, 9).otherwise(0))
    return F.pmod(-total, F.lit(10)).cast("string")


def is_card(value: Column) -> Column:
    """Whether ``value`` has 13 to 19 digits, of which the last is the right check digit."""
    digits = F.array(F.regexp_replace(value, "[^0-9]", ""))
    return F.exists(digits, lambda d: F.length(d).between(13, 19) & (luhn_digit(F.substr(d, F.lit(1), F.length(d) - 1)) == F.right(d, F.lit(1))))


def values_in(found: Column) -> Column:
    """The values of a match of ``FORMS`` and the text around them: ``values, between``.

    In a run of digit groups these are its valid cards from left to right, whatever
    numbers stand beside them; other matches are one value.
    """
    def label(card: Column) -> Column:
        return F.when((card != "") & is_card(card), F.char(F.length(F.regexp_replace(card, "[^0-9]", "")) + 84))

    def groups(i: int) -> Column:
        return F.regexp_extract_all(found, F.lit(GROUP), F.lit(i))

    labels = F.zip_with(groups(1), groups(2), lambda a, b: F.coalesce(label(a), label(b), F.lit("")))
    marked = F.array(F.array_join(F.zip_with(labels, groups(0), lambda a, b: F.concat(a, b)), ""))
    plain = lambda parts: F.transform(parts, lambda p: F.regexp_replace(p, "[a-g]", ""))
    cards = F.get(F.transform(marked, lambda m: F.struct(
        plain(F.regexp_extract_all(m, F.lit(MARKED), F.lit(0))).alias("values"), plain(F.split(m, MARKED, -1)).alias("between"))), 0)
    whole = F.struct(F.array(found).alias("values"), F.array(F.lit(""), F.lit("")).alias("between"))
    is_run = found.rlike(r"^[0-9](?:[ -]?[0-9]){12}") & ~found.rlike(f"^{LOCAL_PHONE}$")
    # A card may also be grouped in its own way if nothing else stands beside it.
    return F.when(is_run, F.get(F.transform(F.array(cards), lambda c: F.when(F.size(c["values"]) > 0, c).otherwise(whole)), 0)).otherwise(whole)


def put_digits(form: Column, digits: Column) -> Column:
    """``form`` with its digits replaced in order."""
    at = F.sequence(F.lit(1), F.length(form))
    return F.array_join(F.transform(at, lambda i: F.when(
        F.substr(form, i, F.lit(1)).rlike("[0-9]"),
        F.substr(digits, F.length(F.regexp_replace(F.substr(form, F.lit(1), i), "[^0-9]", "")), F.lit(1)),
    ).otherwise(F.substr(form, i, F.lit(1)))), "")


def _date(value: Column, key: Column) -> Column:
    """The pseudonym of a date in any of its three forms; null if it is none."""
    out = F.lit(None).cast("string")
    for pattern, form in (("^....-", "yyyy-MM-dd"), (r"^..\.", "dd.MM.yyyy"), ("^../", "dd/MM/yyyy")):
        day = F.date_diff(F.when(value.rlike(pattern + r"[\d./-]+$"), F.try_to_timestamp(value, F.lit(form))).cast("date"), F.lit(FIRST_DAY).cast("date"))
        days, step = DAY_GRID[0] * DAY_GRID[1], DAY_GRID[1]
        moved = permute(F.floor(day / step), day % step, DAY_GRID, key, "date")
        new = F.date_add(F.lit(FIRST_DAY).cast("date"), (moved["a"] * step + moved["b"]).cast("int"))
        out = F.when(day.between(0, days - 1), F.date_format(new, form)).otherwise(out)
    return out


def pseudonym(value: Column, key: Column) -> Column:
    """The pseudonym of a value that has one of the forms; an invalid one stays."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    body = F.substr(digits, F.lit(1), F.length(digits) - 1)
    valid_card = value.rlike("^[0-9](?:[ -]?[0-9]){12,18}$") & is_card(value)
    card = F.get(F.transform(F.array(permute_digits(body, key, "card")), lambda b: F.concat(b, luhn_digit(b))), 0)
    part = lambda i: F.get(F.split(value, r"\."), i).cast("long")
    is_address = value.rlike(r"^\d{1,3}(\.\d{1,3}){3}$")
    address = permute(part(0) * 256 + part(1), part(2) * 256 + part(3), (65536, 65536), key, "address")
    dotted = F.get(F.transform(F.array(address), lambda p: F.concat_ws(
        ".", F.floor(p["a"] / 256), p["a"] % 256, F.floor(p["b"] / 256), p["b"] % 256)), 0)
    # The country code and the form of a phone number stay, its last digits are permuted.
    is_phone = value.rlike(r"^(\+|\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4}$)")
    own = F.length(digits) - F.when(value.startswith("+"), F.length(F.regexp_extract(value, r"^\+(\d{1,3})[ .(-]", 1))).otherwise(0)
    phone = F.concat(F.substr(digits, F.lit(1), F.length(digits) - own), permute_digits(F.right(digits, own), key, "phone"))
    valid_address = is_address & (F.greatest(*[part(i) for i in range(4)]) < 256)
    return (
        F.when(is_phone, put_digits(value, phone)).when(valid_address, dotted)
        .when(valid_card, put_digits(value, card)).otherwise(F.coalesce(_date(value, key), value)))


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with pseudonyms in ``text``, and ``n_replaced``, how many it got.

    Numbers that fail their check (a card's last digit, an address part over 255, a
    day that doesn't exist) stay as they are.  A null text stays null, with 0
    replaced.  A column named ``n_replaced`` is replaced.
    """
    found = F.transform(F.regexp_extract_all("text", F.lit(FORMS), F.lit(0)), values_in)
    pieces = docs.drop("n_replaced").withColumn("_found", F.when(F.col("text").rlike(FORMS), found))
    pieces = pieces.withColumn("_new", F.transform("_found", lambda f: F.transform(f["values"], lambda v: pseudonym(v, F.lit(key)))))

    def joined(between: Column, values: Column) -> Column:
        return F.array_join(F.zip_with(between, F.concat(values, F.array(F.lit(""))), lambda a, b: F.concat(a, b)), "")

    parts = F.zip_with("_found", "_new", lambda f, new: joined(f["between"], new))
    changed = F.size(F.filter(F.zip_with(F.flatten("_found.values"), F.flatten("_new"), lambda a, b: a != b), lambda x: x))
    return pieces.withColumns({
        "text": F.when(F.col("_found").isNull(), F.col("text")).otherwise(joined(F.split("text", FORMS, -1), parts)),
        "n_replaced": F.when(F.col("_found").isNull(), 0).otherwise(changed)}).drop("_found", "_new")


def pseudonymize_documents(spark: SparkSession, base_dir: str, key: str = "change this key") -> DataFrame:
    """Every document with pseudonyms in its text: ``doc_id, text, n_replaced``."""
    return pseudonymize(corpus_table(spark, base_dir, "documents").select("doc_id", "text"), key)
