"""Format-preserving pseudonyms for personal data in texts.

Card, account, phone and social security numbers, IPv4 addresses, dates and the names in e-mail addresses are found by
their form and checked. Each value is a number within the range of its format, and a keyed Feistel
network permutes that range (Black and Rogaway, "Ciphers with arbitrary finite domains", CT-RSA 2002). The
pseudonym of a card number is again a valid card number, that of a date a real date. Equal values get equal
pseudonyms in every document, and different values different ones, without any table of values.
"""

from __future__ import annotations

import hmac
import re
import string
import unicodedata
from collections.abc import Callable
from datetime import date
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS = 10
FIRST_DAY, LAST_DAY = date(1900, 1, 1).toordinal(), date(2099, 12, 31).toordinal()
CACHED_VALUES = 100_000
# Longest name of an e-mail address.
NAME_CHARS = 64

_FORMS = (
    r"(?P<email>(?<![\w.+-])(?u:[\w.+-]+)(?=@(?u:[\w-]+(?:\.[\w-]+)+)))"
    r"|(?<![\w.])(?P<ip>\d{1,3}(?:\.\d{1,3}){3})(?!\.?\d)"
    r"|(?<![\w-])(?P<date>\d{4}-\d\d-\d\d)(?![\w-])"
    r"|(?<![\w/.])(?P<day_text>\d\d/\d\d/\d{4}|\d\d\.\d\d\.\d{4})(?![\w/]|\.\d)"
    r"|(?<![\w-])(?P<social>\d{3}-\d\d-\d{4})(?![\w-])"
    r"|(?<!\w)(?P<account>[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)(?!\w)"
    r"|(?<!\w)(?P<card>\d{13,19}|\d{4}(?:[ -]\d{4}){3}(?:[ -]\d{3})?|\d{4}[ -]\d{6}[ -]\d{5})(?!\w)"
    r"|(?<!\w)(?P<abroad>\+(?!1\b)\d{1,3}(?:[ .-]\d{1,5}){2,5})(?!\w)"
    r"|(?<!\w)(?P<phone>(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4})(?!\w)"
)
# Numbers side by side, which can hold a card number in other groups than the usual ones.
_NUMBERS = r"(?<!\w)(?P<numbers>\d(?:[ -]?\d){12,18})(?!\w)"
_FORM, _RUN, _FOUND = (re.compile(p, re.ASCII) for p in (_FORMS, _NUMBERS, f"{_FORMS}|{_NUMBERS}"))
_GROUP = re.compile(r"\d+", re.ASCII)
_ALPHABETS = (string.digits, string.ascii_lowercase, string.ascii_uppercase)


def permute(value: int, size: int, key: bytes, name: str) -> int:
    """The image of ``value`` in a keyed permutation of ``range(size)``; ``name`` picks the permutation.

    The Feistel network permutes the numbers of an even count of bits. A result outside of the range is
    permuted again until it falls inside, which keeps the mapping one to one.
    """
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask, n_bytes = (1 << half) - 1, (half + 7) // 8
    while True:
        left, right = value >> half, value & mask
        for i in range(ROUNDS):
            digest = hmac.digest(key, b"%s %x %d %x" % (name.encode(), size, i, right), "sha512")
            left, right = right, left ^ int.from_bytes((digest * (n_bytes // 64 + 1))[:n_bytes]) & mask
        value = left << half | right
        if value < size:
            return value


def check_digit(body: str) -> int:
    """The digit that completes ``body`` to a number that passes the Luhn test."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in body[::-2])
    return -(doubled + sum(map(int, body[-2::-2]))) % 10


def _fill(pattern: str, digits: str) -> str:
    """``pattern`` with its digits replaced in turn."""
    following = iter(digits)
    return "".join(next(following) if c.isdigit() else c for c in pattern)


def _card(text: str, key: bytes) -> str | None:
    digits = re.sub(r"\D", "", text)
    if int(digits[-1]) != check_digit(digits[:-1]):
        return None
    n = len(digits) - 1
    body = f"{permute(int(digits[:-1]), 10**n, key, 'card'):0{n}d}"
    return _fill(text, f"{body}{check_digit(body)}")


def _phone(text: str, key: bytes) -> str:
    """Keeps the country code and permutes the ten digits after it."""
    digits = re.sub(r"\D", "", text)
    return _fill(text, f"{digits[:-10]}{permute(int(digits[-10:]), 10**10, key, 'phone'):010d}")


def _ip(text: str, key: bytes) -> str | None:
    parts = [int(p) for p in text.split(".")]
    if max(parts) > 255:
        return None
    return ".".join(map(str, permute(int.from_bytes(bytes(parts)), 2**32, key, "ip").to_bytes(4)))


def _date(text: str, key: bytes) -> str | None:
    try:
        day = date.fromisoformat(text).toordinal()
    except ValueError:
        return None
    if not FIRST_DAY <= day <= LAST_DAY:
        return None
    return date.fromordinal(FIRST_DAY + permute(day - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, key, "date")).isoformat()


def _walk(value: int, size: int, key: bytes, name: str, valid: Callable[[int], bool]) -> int:
    """Permutes the valid numbers below ``size`` among themselves."""
    while not valid(value := permute(value, size, key, name)):
        pass
    return value


def _day_text(text: str, key: bytes) -> str | None:
    """Dates with points have the day first; those with slashes the month, unless it would be above 12."""
    first, second, year = int(text[:2]), int(text[3:5]), int(text[6:])
    day_first = text[2] == "." or first > 12
    try:
        day = date(year, second if day_first else first, first if day_first else second).toordinal()
    except ValueError:
        return None
    if not FIRST_DAY <= day <= LAST_DAY:
        return None
    # Days above 12 stay so where only they tell the day from the month.
    clear = text[2] == "/" and day_first
    new = date.fromordinal(FIRST_DAY + _walk(day - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, key, "date", lambda n: not clear or date.fromordinal(FIRST_DAY + n).day > 12))
    parts = (new.day, new.month) if day_first else (new.month, new.day)
    return f"{parts[0]:02d}{text[2]}{parts[1]:02d}{text[2]}{new.year}"


def _social(text: str, key: bytes) -> str | None:
    """Social security numbers: no part is all zeros, and the first is neither 666 nor above 899."""
    def valid(n: int) -> bool:
        area = n // 10**6
        return 0 < area < 900 and area != 666 and n // 10**4 % 100 > 0 and n % 10**4 > 0

    value = int(text.replace("-", ""))
    return _fill(text, f"{_walk(value, 10**9, key, 'social', valid):09d}") if valid(value) else None


def _account_check(country: str, body: str) -> int:
    return 98 - int("".join(str(int(c, 36)) for c in f"{body}{country}00")) % 97


def _account(text: str, key: bytes) -> str | None:
    """International account numbers keep their country and get new check digits."""
    plain = text.replace(" ", "")
    country, body = plain[:2], plain[4:]
    if int(plain[2:4]) != _account_check(country, body):
        return None
    body = _characters(body, key, f"account {country}")
    new = iter(f"{country}{_account_check(country, body):02d}{body}")
    return "".join(c if c == " " else next(new) for c in text)


def _abroad(text: str, key: bytes) -> str | None:
    """Keeps the country code, which ends at the first separator."""
    code = re.match(r"\+\d+", text, re.ASCII)[0]
    digits = re.sub(r"\D", "", text[len(code):])
    if not 7 <= len(digits) + len(code) - 1 <= 15:
        return None
    return code + _fill(text[len(code):], f"{permute(int(digits), 10 ** len(digits), key, f'phone {code}'):0{len(digits)}d}")


@lru_cache(maxsize=4096)
def _alphabet(c: str) -> str:
    """The characters that ``c`` may become: digits, or letters of its case, outside of ASCII from its part of Unicode."""
    for a in _ALPHABETS:
        if c in a:
            return a
    if not c.isalnum():
        return ""
    start = ord(c) // 64 * 64
    return "".join(x for x in map(chr, range(start, start + 64)) if unicodedata.category(x) == unicodedata.category(c) and not x.isascii())


def _email(text: str, key: bytes) -> str:
    """Permutes the name in pieces as long as a valid one can be."""
    return "".join(_characters(text[i:i + NAME_CHARS], key, f"email {i}" if i else "email") for i in range(0, len(text), NAME_CHARS))


def _characters(text: str, key: bytes, name: str) -> str:
    """Permutes the letters and digits of a text, each within its kind."""
    alphabets = [_alphabet(c) for c in text]
    value, size = 0, 1
    for c, a in zip(text, alphabets, strict=True):
        if a:
            value, size = value * len(a) + a.index(c), size * len(a)
    value, out = permute(value, size, key, name), []
    for c, a in zip(reversed(text), reversed(alphabets), strict=True):
        if a:
            value, at = divmod(value, len(a))
            c = a[at]
        out.append(c)
    return "".join(reversed(out))


_KINDS: dict[str, Callable[[str, bytes], str | None]] = {"card": _card, "phone": _phone, "ip": _ip, "date": _date, "email": _email,
                                                            "day_text": _day_text, "social": _social, "account": _account, "abroad": _abroad}


@lru_cache(maxsize=CACHED_VALUES)
def pseudonym(kind: str, text: str, key: bytes) -> str | None:
    """The pseudonym of one value, or None if the value is not valid for its kind."""
    return _KINDS[kind](text, key)


def _card_among_numbers(text: str, run: re.Match, key: bytes) -> tuple[int, str | None]:
    """The end and the pseudonym of the longest card number that begins a run of numbers and ends with one of
    them, before the next value of a usual form. Without any, the end of the first number and None."""
    groups = [g.span() for g in _GROUP.finditer(text, *run.span())]
    ends = [groups[0][1]]
    for start, end in groups[1:]:
        form = _FORM.match(text, start)
        if form and pseudonym(form.lastgroup, form.group(), key) is not None:
            break
        ends.append(end)
    for end in reversed(ends):
        value = text[run.start():end]
        if sum(map(str.isdigit, value)) >= 13 and (new := pseudonym("card", value, key)) is not None:
            return end, new
    return ends[0], None


def replace_values(text: str | None, key: bytes) -> tuple[str | None, int]:
    """The text with pseudonyms in place of personal values, and how many there are."""
    if text is None:
        return None, 0
    parts, n, copied, at = [], 0, 0, 0
    while m := _FOUND.search(text, at):
        start, at = m.span()
        new = None if m.lastgroup == "numbers" else pseudonym(m.lastgroup, m.group(), key)
        if new is None and (run := _RUN.match(text, start)):
            at, new = _card_among_numbers(text, run, key)
        if new is not None:
            parts += text[copied:start], new
            n, copied = n + 1, at
    return "".join([*parts, text[copied:]]), n


def pseudonymise(documents: DataFrame, key: bytes) -> DataFrame:
    """Replace the personal values in ``text`` and add ``n_replaced``, the number of them.

    All rows and other columns stay (a column named ``n_replaced`` is replaced). Missing texts stay missing
    and empty ones empty. Numbers that fail their check (Luhn digit, parts of an address above 255, dates
    that do not exist or lie outside of 1900 to 2099) are no personal values and stay. The key must be kept
    secret: who has it can undo the permutation.
    """

    @F.pandas_udf("text string, n_replaced long")
    def replaced(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([replace_values(t, key) for t in texts], columns=["text", "n_replaced"])

    new = documents.withColumn("n_replaced", replaced("text"))
    return new.withColumns({"text": F.col("n_replaced.text"), "n_replaced": F.col("n_replaced.n_replaced")})
