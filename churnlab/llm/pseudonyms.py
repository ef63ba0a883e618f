"""Format-preserving pseudonyms for personal data in texts.

Card and bank account numbers with valid check digits, phone numbers, social security numbers, IPv4 addresses, calendar
dates, mailbox names of e-mail addresses and hexadecimal access tokens are replaced within
their own format: a date becomes another date, a valid card number another valid one.  A keyed
Feistel network permutes the values of each format, so the same value gets the same pseudonym in
every document, different values never meet, and whoever holds the key can restore them.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from datetime import date, timedelta
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.llm.text import type_of
from churnlab.sources.tables import read_table

ROUNDS = 8
FIRST_DAY, LAST_DAY = date(1900, 1, 1), date(2099, 12, 31)
#: The key of reports where the session has none.  It is public, so it protects nobody.
REPORT_KEY = b"corpus pseudonyms"
#: The session setting that holds the secret key; Spark hides settings with this word in its logs.
KEY_SETTING = "spark.churnlab.pseudonyms.secret"

FOUND = re.compile(r"""
  (?P<email>(?<![\w.+%-])[\w.+%-]+(?=@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+))
| (?<!\w)(?P<iban>[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}
    |[ ][A-Z0-9]{4}(?:[ ](?=[A-Z]*\d)[A-Z0-9]{4}){1,6}(?:[ ](?=[A-Z]*\d)[A-Z0-9]{1,3})?))(?!\w)
| (?P<token>(?<=["'=:\s])[0-9a-fA-F]{32,64}(?![0-9A-Za-z]))
| (?<![\w.])(?P<ip>\d{1,3}(?:\.\d{1,3}){3})(?!\.?\d)
| (?<![\w.-])(?P<iso>\d{4}-\d\d-\d\d)(?![\w-])
| (?<![\w./])(?P<european>\d\d\.\d\d\.\d{4})(?!\w)
| (?<![\w./])(?P<american>\d\d/\d\d/\d{4})(?![\w/])
| (?<![\w-])(?P<ssn>\d{3}-\d\d-\d{4})(?![\w-])
| (?<![\w.-])(?P<phone>\+\d(?:[ .()-]{0,2}\d){7,14}|(?:\(\d{3}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]\d{4})(?![\w-])
| (?<![\w.-])(?P<card>\d{13,19}|\d{4}(?P<apart>[ -])(?:
    \d{4}(?P=apart)\d{4}(?P=apart)\d{4}(?:(?P=apart)\d{3})?|\d{6}(?P=apart)\d{4,5}))(?![\w-])
""", re.VERBOSE)
#: Every value holds a digit or stands before this sign.
POSSIBLE = re.compile(r"[\d@]|[0-9a-fA-F]{32}")
#: Country codes of phone numbers: those of one and two digits; all others have three.
COUNTRY_CODE = re.compile(r"[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}")
DATES = {"iso": "%Y-%m-%d", "european": "%d.%m.%Y", "american": "%m/%d/%Y"}


class Permutation:
    """Keyed permutations of the numbers below any size, without fixed points."""

    def __init__(self, key: bytes):
        self.key = blake2b(key).digest()

    def _network(self, value: int, size: int, kind: str, backwards: bool) -> int:
        half = max(1, -(-(size - 1).bit_length() // 2))
        mask = (1 << half) - 1
        rounds = range(ROUNDS)[::-1] if backwards else range(ROUNDS)
        while True:
            left, right = value >> half, value & mask
            for n in rounds:
                known = left if backwards else right
                text = f"{kind}/{size}/{n}/{known}".encode()
                mixed = int.from_bytes(blake2b(text, key=self.key).digest(), "big") & mask
                left, right = (right ^ mixed, left) if backwards else (right, left ^ mixed)
            value = left << half | right
            if value < size:  # the network covers a power of two: walk on until inside
                return value

    def _turned(self, value: int, size: int, kind: str, step: int) -> int:
        # A full cycle seen through the network moves every value, which the network alone
        # does not promise.
        place = self._network(value, size, kind, False)
        return self._network((place + step) % size, size, kind, True)

    def hide(self, value: int, size: int, kind: str) -> int:
        return self._turned(value, size, kind, 1) if size > 1 else value

    def restore(self, value: int, size: int, kind: str) -> int:
        return self._turned(value, size, kind, -1) if size > 1 else value


def luhn_digit(digits: str) -> str:
    """The check digit that makes a card number valid."""
    total = sum(sum(divmod(int(d) * (2 - n % 2), 10)) for n, d in enumerate(reversed(digits)))
    return str(-total % 10)


def iban_digits(country: str, account: str) -> str:
    """The two check digits of an account number in its country."""
    return f"{98 - int(''.join(str(int(c, 36)) for c in account + country + '00')) % 97:02}"


def _refilled(value: str, change: Callable[[int, int], int]) -> str:
    """Change the digits and ASCII letters of ``value`` as one number; the rest stays."""
    radix = [10 if "0" <= c <= "9" else 26 if c.isascii() and c.isalpha() else 1 for c in value]
    number, size = 0, 1
    for c, r in zip(value, radix):
        number = number * r + (0 if r == 1 else int(c, 36) - (10 if r == 26 else 0))
        size *= r
    number, out = change(number, size), []
    for c, r in zip(reversed(value), reversed(radix)):
        number, digit = divmod(number, r)
        new = c if r == 1 else str(digit) if r == 10 else chr(97 + digit)
        out.append(new.upper() if c.isupper() and r == 26 else new)
    return "".join(reversed(out))


def _changed(kind: str, value: str, change: Callable[[int, int, str], int]) -> str | None:
    """The value's counterpart in its format, or None if it isn't a valid value."""
    if kind in DATES:
        day, month, year = {"iso": (8, 5, 0), "european": (0, 3, 6), "american": (3, 0, 6)}[kind]
        try:
            found = date(int(value[year:year + 4]), int(value[month:month + 2]),
                         int(value[day:day + 2]))
        except ValueError:
            return None
        if not FIRST_DAY <= found <= LAST_DAY:
            return None
        days = change((found - FIRST_DAY).days, (LAST_DAY - FIRST_DAY).days + 1, "date")
        return (FIRST_DAY + timedelta(days)).strftime(DATES[kind])
    if kind == "ip":
        parts = [int(p) for p in value.split(".")]
        if max(parts) > 255 or any(len(p) > 1 and p[0] == "0" for p in value.split(".")):
            return None
        return ".".join(map(str, change(int.from_bytes(bytes(parts)), 1 << 32, kind)
                            .to_bytes(4)))
    if kind == "token":
        new = f"{change(int(value, 16), 16 ** len(value), kind):0{len(value)}x}"
        return new.upper() if value == value.upper() else new
    if kind in ("card", "phone", "ssn"):
        digits = re.sub(r"\D", "", value)
        checked = kind == "card"
        if checked and luhn_digit(digits[:-1]) != digits[-1]:
            return None
        # A phone number keeps its country code, so it is the same with and without one.
        body = digits[:-1] if checked else digits[
            COUNTRY_CODE.match(digits).end():] if value[0] == "+" else digits
        new = f"{change(int(body), 10 ** len(body), kind):0{len(body)}}"
        new = iter(new + luhn_digit(new) if checked else digits[:-len(body)] + new)
        return re.sub(r"\d", lambda _: next(new), value)
    if kind == "iban":
        whole = value.replace(" ", "")
        country, account = whole[:2], whole[4:]
        if whole[2:4] != iban_digits(country, account):
            return None
        account = _refilled(account, lambda number, size: change(number, size, kind + country))
        new = iter(country + iban_digits(country, account) + account)
        return re.sub(r"\w", lambda _: next(new), value)
    return _refilled(value, lambda number, size: change(number, size, kind))


def replace_values(text: str, change: Callable[[int, int, str], int]) -> tuple[str, list[str]]:
    """``text`` with every valid value changed, and the kinds of these values in order."""
    kinds: list[str] = []

    def one(match: re.Match) -> str:
        kind = next(k for k, v in match.groupdict().items() if v is not None and k != "apart")
        new = _changed(kind, match[kind], change)
        if new is None:
            return match[0]
        kinds.append("date" if kind in DATES else kind)
        return new

    return (FOUND.sub(one, text), kinds) if POSSIBLE.search(text) else (text, kinds)


def pseudonymise(docs: DataFrame, key: bytes, text_col: str = "text",
                 restore: bool = False) -> DataFrame:
    """The columns of ``docs`` as a struct ``document`` with the text's values replaced.

    ``kinds`` names what was replaced, in order.  With ``restore`` the same key turns the
    pseudonyms back.  NULL and empty texts stay as they are, numbers that fail their check are
    left alone, and repeated rows, NULL ids and columns of any name pass through.
    """
    def replaced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        permutation = Permutation(key)
        change = permutation.restore if restore else permutation.hide
        for batch in batches:
            done = [(None, []) if text is None else replace_values(text, change)
                    for text in (value.as_py() for value in batch.column(1))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([d[0] for d in done], pa.string()),
                 pa.array([d[1] for d in done], pa.list_(pa.string()))],
                ["rest", "text", "kinds"])

    others = [c for c in docs.columns if c != text_col]
    slim = docs.select(F.struct(*[F.col(f"`{c}`") for c in others], F.lit(0).alias("__row"))
                       .alias("rest"), F.col(f"`{text_col}`").cast("string").alias("text"))
    done = slim.mapInArrow(replaced, f"rest {type_of(slim, 'rest')}, text string, "
                                     "kinds array<string>")
    return done.select(F.struct(*[
        F.col("text").alias(c) if c == text_col else F.col("rest").getField(c).alias(c)
        for c in docs.columns]).alias("document"), "kinds")


def session_key(spark: SparkSession) -> bytes:
    """The key in the session's settings; a job on real data needs one there."""
    return spark.conf.get(KEY_SETTING, REPORT_KEY.decode()).encode()


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text with pseudonyms, and how many values of which kinds it had."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return pseudonymise(docs, session_key(spark)).select(
        "document.doc_id", "document.text", F.size("kinds").cast("bigint").alias("n_replaced"),
        F.array_sort(F.array_distinct("kinds")).alias("kinds"))
