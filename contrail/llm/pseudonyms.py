"""Replace personal data by format-preserving pseudonyms from a keyed Feistel permutation.

Found values are checked first: card numbers by their check digit, network addresses and dates
by their ranges. What passes is numbered within its format, that number is permuted by a Feistel
network under the caller's key, and the result is written in the same format. So a value has the
same pseudonym in every document, different values of a format never share one, and the
replaced text keeps the form that parsers and models expect. What fails its check stays as it is.

Kinds and what changes: e-mail addresses (the name before the @), card numbers (all digits,
with a valid check digit again), phone numbers (all digits after the country code), IPv4
addresses (all four parts), dates (the day, within 1900 to 2099).

Defined results: a null text stays null and an empty one empty; a text without personal data is
returned unchanged.
"""

from __future__ import annotations

import datetime
import re
import secrets
import sys
import unicodedata
from collections import defaultdict
from collections.abc import Callable
from functools import lru_cache
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.plans.tables import table_file

ROUNDS = 8
FIRST_DAY, LAST_DAY = datetime.date(1900, 1, 1).toordinal(), datetime.date(2099, 12, 31).toordinal()

_MARKS = {k for k in range(sys.maxunicode + 1) if unicodedata.category(chr(k))[0] == "M"}
#: Ranges of the marks that belong to letters of many scripts, which ``\\w`` lacks.
MARKS = "".join(f"{chr(a)}-{chr(b)}" for a, b in zip(sorted(k for k in _MARKS if k - 1 not in _MARKS),
                                                     sorted(k for k in _MARKS if k + 1 not in _MARKS)))
EMAIL = re.compile(rf"(?<![\w{MARKS}.+-])([\w{MARKS}.+-]+)@[\w{MARKS}-]+(?:\.[\w{MARKS}-]+)*"
                   rf"\.(?:[^\W\d_][{MARKS}]*){{2,}}")
#: Long digit runs, dotted addresses, dates and phone numbers; the group name is the kind.
NUMBER = re.compile(
    r"(?<![\w.])(?:(?P<card>\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}|\d{13,19})(?!\w)"
    r"|(?P<address>\d{1,3}(?:\.\d{1,3}){3})(?![\w]|\.\d)"
    r"|(?P<date>\d{4}-\d\d-\d\d|\d\d[./]\d\d[./]\d{4})(?!\w))"
    r"|(?<![\w+])(?P<phone>\+\d{1,3}[ .-]?(?:\(\d{2,4}\)|\d{2,4})[ .-]?\d{3,4}[ .-]?\d{3,4}|\+\d{2} ?\d(?: ?\d\d){4}"
    r"|(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4})(?!\w)")
#: Country codes of two digits; those that begin with 1 or 7 have one digit, all others three.
TWO_DIGIT_COUNTRIES = ("20 27 30 31 32 33 34 36 39 40 41 43 44 45 46 47 48 49 51 52 53 54 55 56 57 58 "
                       "60 61 62 63 64 65 66 81 82 84 86 90 91 92 93 94 95 98").split()
LETTERS = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
           "".join(chr(c) for c in range(0xDF, 0x100) if c != 0xF7))


def permute(value: int, size: int, key: bytes, tweak: str) -> int:
    """A keyed permutation of ``range(size)``: a Feistel network, walked until it is back inside."""
    half = max(1, (size - 1).bit_length() + 1 >> 1)
    mask, width = (1 << half) - 1, (half + 7) // 8
    while True:
        left, right = value >> half, value & mask
        for number in range(ROUNDS):
            digest = blake2b(right.to_bytes(width) + number.to_bytes(1) + tweak.encode(), key=key,
                             digest_size=max(8, min(64, width))).digest()
            left, right = right, left ^ int.from_bytes(digest) & mask
        value = left << half | right
        if value < size:
            return value


@lru_cache(maxsize=1)
def _other_letters() -> dict[str, str]:
    """For each letter, digit and mark outside ``LETTERS``, all those of its script and category."""
    groups = defaultdict(list)
    for c in map(chr, range(0x80, sys.maxunicode + 1)):
        if (c.isalnum() or ord(c) in _MARKS) and not any(c in letters for letters in LETTERS):
            groups[unicodedata.name(c, "").split(" ")[0], unicodedata.category(c)].append(c)
    rare = [c for group in groups.values() if len(group) < 10 for c in group]
    alphabets = ["".join(group) for group in (rare, *(g for g in groups.values() if len(g) >= 10))]
    return {c: letters for letters in alphabets for c in letters}


def _alphabet(c: str) -> str | None:
    return next((letters for letters in LETTERS if c in letters), None) or (None if c.isascii() else _other_letters().get(c))


def permute_characters(text: str, key: bytes, kind: str) -> str:
    """Permute digits among digits and letters among letters of their script and case; other characters stay."""
    places = [(i, letters) for i, c in enumerate(text) if (letters := _alphabet(c))]
    value, size = 0, 1
    for i, letters in places:
        value, size = value * len(letters) + letters.index(text[i]), size * len(letters)
    form = "".join(str(LETTERS.index(a)) if (a := _alphabet(c)) in LETTERS else a[0] if a else c for c in text)
    value, out = permute(value, size, key, f"{kind}:{form}"), list(text)
    for i, letters in reversed(places):
        value, digit = divmod(value, len(letters))
        out[i] = letters[digit]
    return "".join(out)


def check_digit(digits: str) -> str:
    """Last digit of a card number whose other digits are given."""
    doubled = [int(c) * (2 - k % 2) for k, c in enumerate(reversed(digits))]
    return str(-sum(d // 10 + d % 10 for d in doubled) % 10)


def _with_digits(text: str, digits: str) -> str:
    """The text with its digits replaced in turn."""
    fresh = iter(digits)
    return re.sub(r"\d", lambda _: next(fresh), text)


def _card(text: str, key: bytes) -> str:
    digits = re.sub(r"\D", "", text)
    if check_digit(digits[:-1]) != digits[-1]:
        return text
    changed = permute_characters(digits[:-1], key, "card")
    return _with_digits(text, changed + check_digit(changed))


def _address(text: str, key: bytes) -> str:
    parts = [int(part) for part in text.split(".")]
    if max(parts) > 255:
        return text
    return ".".join(map(str, permute(int.from_bytes(bytes(parts)), 1 << 32, key, "address").to_bytes(4)))


def _date(text: str, key: bytes) -> str:
    form = "%Y-%m-%d" if text[4] == "-" else f"%d{text[2]}%m{text[5]}%Y"
    for form in (form, form.replace("%d/%m", "%m/%d")):
        try:
            day = datetime.datetime.strptime(text, form).date().toordinal()
        except ValueError:
            continue
        if FIRST_DAY <= day <= LAST_DAY:
            moved = permute(day - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, key, "date") + FIRST_DAY
            return datetime.date.fromordinal(moved).strftime(form)
    return text


def _phone(text: str, key: bytes) -> str:
    """Only the digits count, so a number has one pseudonym in all its spellings."""
    digits = re.sub(r"\D", "", text)
    country = 0 if text[0] != "+" else 1 if digits[0] in "17" else 2 if digits[:2] in TWO_DIGIT_COUNTRIES else 3
    return _with_digits(text, digits[:country] + permute_characters(digits[country:], key, "phone"))


_NUMBERS: dict[str, Callable[[str, bytes], str]] = {"card": _card, "address": _address, "date": _date, "phone": _phone}
KINDS = ("email", *_NUMBERS)


def pseudonymise(text: str, key: bytes) -> tuple[str, dict[str, int]]:
    """The text with pseudonyms, and how many values of each kind were replaced."""
    counts = dict.fromkeys(KINDS, 0)

    def email(match: re.Match) -> str:
        counts["email"] += 1
        return permute_characters(match[1], key, "email") + match[0][len(match[1]):]

    def number(match: re.Match) -> str:
        kind = match.lastgroup
        changed = _NUMBERS[kind](match[0], key)
        counts[kind] += changed != match[0]
        return changed

    # An address's digits must not be taken for a number again, so the parts between are searched.
    out, last = [], 0
    for match in EMAIL.finditer(text) if "@" in text else ():
        out += [NUMBER.sub(number, text[last:match.start()]), email(match)]
        last = match.end()
    return "".join([*out, NUMBER.sub(number, text[last:])]), counts


def pseudonyms_of(text: Column, key: bytes) -> Column:
    """A struct of the changed ``text`` and ``n_email``, ``n_card``, ... for a text column."""
    fields = "text string, " + ", ".join(f"n_{kind} int" for kind in KINDS)
    digit = re.compile(r"[0-9@]").search

    @F.arrow_udf(fields)
    def change(texts: pa.Array) -> pa.Array:
        changed, counts = [], []
        for value in texts:
            value = value.as_py()
            found = pseudonymise(value, key) if value and digit(value) else (value, dict.fromkeys(KINDS, 0))
            changed.append(found[0])
            counts.append(found[1])
        return pa.StructArray.from_arrays(
            [pa.array(changed, pa.string()), *(pa.array([c[kind] for c in counts], pa.int32()) for kind in KINDS)],
            ["text", *(f"n_{kind}" for kind in KINDS)])

    return change(text)


def run_pseudonyms(spark: SparkSession, tables_dir: str, key: bytes | None = None) -> DataFrame:
    """All documents with pseudonyms in their texts.

    Without a key a new one is drawn, so values stay linked within this result but cannot be linked to others.
    """
    found = pseudonyms_of(F.col("text"), key or secrets.token_bytes(32))
    documents = spark.read.parquet(table_file(tables_dir, "documents"))
    return documents.select("doc_id", found.alias("found")).select("doc_id", "found.*")
