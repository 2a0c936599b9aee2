"""Format-preserving pseudonyms for personal data.

Numbers, dates and addresses that pass the checks of their kind are replaced by others of the
same kind and format.  The replacement is a keyed permutation (a Feistel network over the kind's
own range of values), so a value has one pseudonym in all documents, two values never share one,
and without the key the original cannot be computed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from datetime import date
from hashlib import blake2b
from math import isqrt

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsprism.llm.common import free_name, with_package

ROUNDS = 10
#: Dates are exchanged within these years.
FIRST_DAY, LAST_DAY = date(1900, 1, 1).toordinal(), date(2099, 12, 31).toordinal()

#: What any number, date or network address has; only texts with such a run are searched for them.
_NUMERIC = re.compile(r"[0-9][0-9 ().+/:\-]{5,}[0-9]|[0-9]{2}[A-Z]{4}[0-9]{4}")
_FREE = r"(?<![0-9A-Za-z])(?<![0-9][.,])"
_END = r"(?![0-9A-Za-z])"
_NUMBERS = re.compile(
    rf"(?P<ip>(?<![0-9A-Za-z.])(?:[0-9]{{1,3}}\.){{3}}[0-9]{{1,3}}(?!\.?[0-9A-Za-z]))"
    rf"|(?P<iban>{_FREE}[A-Z]{{2}}[0-9]{{2}}(?: ?[0-9A-Z]{{4}}){{2,7}}(?: ?[0-9A-Z]{{1,3}})?{_END})"
    rf"|(?P<date>{_FREE}(?:[0-9]{{4}}(?P<d1>[-/.])[0-9]{{1,2}}(?P=d1)[0-9]{{1,2}}|[0-9]{{1,2}}(?P<d2>[-/.])[0-9]{{1,2}}(?P=d2)[0-9]{{4}}){_END})"
    rf"|(?P<card>{_FREE}(?:[0-9]{{13,19}}|[0-9]{{4}}(?P<c1>[ -])[0-9]{{4}}(?P=c1)[0-9]{{4}}(?P=c1)[0-9]{{1,7}}|[0-9]{{4}}(?P<c2>[ -])[0-9]{{6}}(?P=c2)[0-9]{{5}}){_END})"
    rf"|(?P<ssn>{_FREE}[0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}}{_END})"
    rf"|(?P<phone>\+1[ .-]?\(?[0-9]{{3}}\)?[ .-]?[0-9]{{3}}[ .-]?[0-9]{{4}}{_END}|\+[2-9][0-9]{{0,2}}[ .-]?(?:\([0-9]{{1,5}}\)[ .-]?)?[0-9]{{1,5}}(?:[ .-]?[0-9]{{2,5}}){{1,5}}{_END}"
    rf"|\([0-9]{{3}}\) ?[0-9]{{3}}[ .-][0-9]{{4}}{_END}|{_FREE}[0-9]{{3}}(?P<p1>[.-])[0-9]{{3}}(?P=p1)[0-9]{{4}}{_END})"
)
_EMAIL = re.compile(r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}")
_SECRET = re.compile(r"(?i)(?:token|password|passwd|secret|api[_-]?key|access[_-]?key)[\"']?\s*[:=]\s*[\"']?([A-Za-z0-9+/_\-]{8,})")

#: Country calling codes have one digit (1, 7), two (these), or else three.
_TWO_DIGIT_CODES = set("20 27 30 31 32 33 34 36 39 40 41 43 44 45 46 47 48 49 51 52 53 54 55 56 57 58 60 61 62 63 64 65 66 81 82 84 86 90 91 92 93 94 95 98".split())

#: Characters of an IBAN by country.
_IBAN_SIZES = {
    country: size
    for size, countries in {
        15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL",
        24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
    }.items()
    for country in countries.split()
}
#: Where another IBAN may begin inside what looks like one.
_NEXT_IBAN = re.compile(r" (?=[A-Z]{2}[0-9]{2})")

_DIGITS = "0123456789"
_ALPHABETS = [_DIGITS, "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"]
_ALPHABET_OF = {c: a for a in _ALPHABETS for c in a}


class Pseudonyms:
    """The replacements under one key."""

    def __init__(self, key: bytes):
        self._key = blake2b(key).digest()

    def _noise(self, kind: str, turn: int, value: int) -> int:
        message = f"{kind} {turn} {value:x}".encode()
        width = value.bit_length() // 8 + 16
        return int.from_bytes(b"".join(blake2b(message + bytes([i]), key=self._key).digest() for i in range(width // 64 + 1)))

    def permute(self, value: int, size: int, kind: str) -> int:
        """A permutation of the numbers below ``size``: a Feistel network on two halves, repeated while it leaves the range."""
        side = isqrt(size - 1) + 1
        while True:
            left, right = divmod(value, side)
            for turn in range(ROUNDS):
                left, right = right, (left + self._noise(kind, turn, right)) % side
            value = left * side + right
            if value < size:
                return value

    def _digits(self, text: str, kind: str) -> str:
        return str(self.permute(int(text), 10 ** len(text), f"{kind}{len(text)}")).zfill(len(text))

    def characters(self, text: str, kind: str) -> str:
        """Each ASCII letter and digit replaced by one of its own sort; other characters stay."""
        value, size = 0, 1
        for c in text:
            if alphabet := _ALPHABET_OF.get(c):
                value, size = value * len(alphabet) + alphabet.index(c), size * len(alphabet)
        value, out = self.permute(value, size, kind + re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "0", text)))), []
        for c in reversed(text):
            if alphabet := _ALPHABET_OF.get(c):
                value, at = divmod(value, len(alphabet))
                c = alphabet[at]
            out.append(c)
        return "".join(reversed(out))

    def ip(self, text: str) -> str | None:
        parts = [int(x) for x in text.split(".")]
        if max(parts) > 255:
            return None
        return ".".join(map(str, self.permute(int.from_bytes(bytes(parts)), 1 << 32, "ip").to_bytes(4)))

    def card(self, text: str) -> str | None:
        digits = re.sub("[ -]", "", text)
        if _luhn(digits[:-1]) != digits[-1] or not digits.strip("0"):
            return None
        body = self._digits(digits[:-1], "card")
        return _refill(text, body + _luhn(body))

    def iban(self, text: str) -> str | None:
        plain = text.replace(" ", "")
        if not 15 <= len(plain) <= 34 or _mod97(plain[4:] + plain[:4]) != 1:
            return None
        body = self.characters(plain[4:], "iban")
        marks = iter(plain[:2] + f"{98 - _mod97(body + plain[:2] + '00'):02d}" + body)
        return "".join(c if c == " " else next(marks) for c in text)

    def _leading_iban(self, text: str) -> tuple[str, str | None]:
        """The IBAN that ``text`` begins with, and its replacement; words and numbers can follow it."""
        starts = [text[:end] for end in (len(text), *(i for i, c in enumerate(text) if c == " "))]
        size = _IBAN_SIZES.get(text[:2])
        for start in sorted(starts, key=lambda x: (len(x.replace(" ", "")) != size, -len(x))):
            if new := self.iban(start):
                return start, new
        return text, None

    def _numbers(self, text: str) -> tuple[str, int]:
        """The text with its numbers, dates and network addresses replaced, and how many those were."""
        parts, done, at, count = [], 0, 0, 0
        while match := _NUMBERS.search(text, at):
            kind, found = match.lastgroup, match[0]
            found, new = self._leading_iban(found) if kind == "iban" else (found, getattr(self, kind)(found))
            at = match.start() + len(found)
            if new is not None:
                parts += text[done : match.start()], new
                done, count = at, count + 1
            elif kind == "iban" and (later := _NEXT_IBAN.search(text, match.start(), at)):
                at = later.end()
        return "".join([*parts, text[done:]]), count

    def ssn(self, text: str) -> str | None:
        area, group, serial = text.split("-")
        return None if area in ("000", "666") or area[0] == "9" or group == "00" or serial == "0000" else _refill(text, self._digits(area + group + serial, "ssn"))

    def phone(self, text: str) -> str | None:
        """The digits behind the country code change; they alone decide, so that all spellings of a number get the same ones.  A "(0)" between them stays."""
        head, zero, tail = text.partition("(0)")
        digits = re.sub("[^0-9]", "", head + tail)
        if not 8 <= len(digits) <= 15:
            return None
        kept = 0 if text[0] != "+" else 1 if digits[0] in "17" else 2 if digits[:2] in _TWO_DIGIT_CODES else 3
        new = digits[:kept] + self._digits(digits[kept:], "phone")
        split = len(re.sub("[^0-9]", "", head))
        return _refill(head, new[:split]) + zero + _refill(tail, new[split:])

    def date(self, text: str) -> str | None:
        mark = re.search("[-/.]", text)[0]
        parts = text.split(mark)
        for order in ((0, 1, 2),) if len(parts[0]) == 4 else ((2, 1, 0), (2, 0, 1)):
            try:
                day = date(*(int(parts[i]) for i in order)).toordinal()
            except ValueError:
                continue
            if FIRST_DAY <= day <= LAST_DAY:
                new = date.fromordinal(FIRST_DAY + self.permute(day - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, "date"))
                fields = dict(zip(order, (new.year, new.month, new.day)))
                padded = any(len(x) == 2 and x[0] == "0" for x in parts) or all(len(x) >= 2 for x in parts)
                return mark.join(f"{fields[i]:02d}" if padded else str(fields[i]) for i in range(3))
        return None

    def email(self, text: str) -> str:
        name, _, ending = text.rpartition(".")
        return f"{self.characters(name, 'email')}.{ending}"

    def replace(self, text: str) -> tuple[str, int]:
        """The text with its personal data replaced, and how many values that were."""
        count = 0

        def hide(match: re.Match) -> str:
            nonlocal count
            count += 1
            return match[0][: match.start(1) - match.start()] + self.characters(match[1], "secret")

        def address(match: re.Match) -> str:
            nonlocal count
            count += 1
            return self.email(match[0])

        if "=" in text or ":" in text:
            text = _SECRET.sub(hide, text)
        if _NUMERIC.search(text):
            text, numbers = self._numbers(text)
            count += numbers
        if "@" in text:
            text = _EMAIL.sub(address, text)
        return text, count


def _luhn(digits: str) -> str:
    """The check digit that follows ``digits``."""
    total = sum(int(d) if i % 2 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def _mod97(text: str) -> int:
    return int("".join(str(int(c, 36)) for c in text)) % 97


def _refill(text: str, digits: str) -> str:
    """``text`` with its digits exchanged in order."""
    new = iter(digits)
    return "".join(next(new) if c in _DIGITS else c for c in text)


def pseudonymised(text: Column, key: bytes) -> Column:
    """A struct of the new ``text`` and ``n_replaced``; null texts stay null."""

    @F.pandas_udf("text string, n_replaced int")
    def run(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = Pseudonyms(key)
        for batch in texts:
            yield pd.DataFrame([(None, 0) if x is None else names.replace(x) for x in batch], columns=["text", "n_replaced"])

    return run(text)


def pseudonymise(docs: DataFrame, key: bytes, text_col: str = "text") -> DataFrame:
    """``docs`` with the personal data in ``text_col`` replaced, and ``n_replaced`` added.

    Replaced are card numbers (Luhn), IBANs (mod 97), US social security numbers, phone numbers,
    IPv4 addresses, calendar dates, e-mail addresses, and values given as a token, password or
    key.  Everything else in a text stays as it is.  Null texts stay null, repeated rows change
    alike, a column named ``n_replaced`` that was there before is overwritten, and an empty table stays empty.
    """
    new = free_name(docs, "_new")
    done = with_package(docs).withColumn(new, pseudonymised(F.col(text_col), key))
    return done.withColumns({text_col: F.col(new)["text"], "n_replaced": F.col(new)["n_replaced"]}).drop(new)
