"""Replace personal numbers, dates, addresses and secrets by keyed pseudonyms of the same format.

Each value is checked (card and account checksums, calendar dates, address
ranges), read as a number within the set of values of its format, permuted by a
keyed Feistel network, and written back. Equal values get equal pseudonyms in
every document, so records stay linked; without the key they can't be reversed.
"""

from __future__ import annotations

import datetime
import hashlib
import ipaddress
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .tasks import Memo, map_batches, slices

ROUNDS = 8
_DIGITS, _LOWER, _UPPER, _HEX = string.digits, string.ascii_lowercase, string.ascii_uppercase, "0123456789abcdef"


def permute(value: int, size: int, key: bytes, tweak: str) -> int:
    """A keyed permutation of 0 .. size - 1 (values that leave the range are permuted again)."""
    if size < 2:
        return value
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = (1 << half) - 1
    while True:
        left, right = value >> half, value & mask
        for r in range(ROUNDS):
            text = f"{tweak}/{size}/{r}/{right}".encode()
            mixed = hashlib.blake2b(text, key=key, digest_size=min(64, half // 8 + 1)).digest()
            left, right = right, left ^ int.from_bytes(mixed, "big") & mask
        value = left << half | right
        if value < size:
            return value


def permute_text(text: str, key: bytes, tweak: str, hexadecimal: bool = False) -> str:
    """Permute digits among digits and letters among letters of the same case; the rest stays."""
    def alphabet(c: str) -> str:
        if hexadecimal:
            return _HEX if c in _HEX else ""
        return next((a for a in (_DIGITS, _LOWER, _UPPER) if c in a), "")

    sets = [alphabet(c) for c in text]
    value = 0
    size = 1
    for c, s in zip(text, sets):
        if s:
            value, size = value * len(s) + s.index(c), size * len(s)
    value, out = permute(value, size, key, tweak), []
    for c, s in zip(reversed(text), reversed(sets)):
        if s:
            value, at = divmod(value, len(s))
            c = s[at]
        out.append(c)
    return "".join(reversed(out))


def luhn(digits: str) -> int:
    """The check sum of a card number, 0 modulo 10 if it is valid."""
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))


def _refill(pattern: str, digits: str) -> str:
    """pattern with its digits replaced in order."""
    left = iter(digits)
    return "".join(next(left) if c.isdigit() else c for c in pattern)


def card(found: str, key: bytes) -> str:
    digits = re.sub(r"\D", "", found)
    if luhn(digits) % 10 or len(set(digits)) == 1:
        return found
    body = permute_text(digits[1:-1], key, "card")
    start = digits[0] + body
    return _refill(found, start + str(-luhn(start + "0") % 10))


def account(found: str, key: bytes) -> str:
    """International bank account numbers: the country stays, the check digits follow the pseudonym."""
    plain = found.replace(" ", "").upper()

    def rest(code: str) -> int:
        return int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97

    if not 15 <= len(plain) <= 34 or rest(plain) != 1:
        return found
    body = permute_text(plain[4:], key, "account")
    plain = plain[:2] + f"{98 - rest(plain[:2] + '00' + body):02d}" + body
    left = iter(plain.lower() if found.islower() else plain)
    return "".join(c if c == " " else next(left) for c in found)


_FIRST, _LAST = datetime.date(1900, 1, 1).toordinal(), datetime.date(2099, 12, 31).toordinal()


def date(found: str, key: bytes) -> str:
    """Numeric dates become other calendar dates in the same notation; other numbers stay."""
    a, sign, b, _, c = re.split(r"([-/.])", found)
    orders = ["%Y %m %d"] if len(a) == 4 else ["%d %m %Y", "%m %d %Y"]
    for order in orders:
        try:
            day = datetime.datetime.strptime(f"{a} {b} {c}", order).date().toordinal()
        except ValueError:
            continue
        if _FIRST <= day <= _LAST:
            new = datetime.date.fromordinal(_FIRST + permute(day - _FIRST, _LAST - _FIRST + 1, key, "date"))
            return new.strftime(order).replace(" ", sign)
    return found


def address(found: str, key: bytes) -> str:
    """IPv4 addresses."""
    parts = [int(p) for p in found.split(".")]
    if max(parts) > 255:
        return found
    value = permute(int.from_bytes(bytes(parts), "big"), 1 << 32, key, "address")
    return ".".join(map(str, value.to_bytes(4, "big")))


def long_address(found: str, key: bytes) -> str:
    """IPv6 addresses, written in their short form. The loopback address stays."""
    try:
        value = int(ipaddress.IPv6Address(found))
    except ValueError:
        return found
    if value < 2 or not re.search(r"\d", found):
        return found
    return str(ipaddress.IPv6Address(permute(value, 1 << 128, key, "long address")))


def phone(found: str, key: bytes) -> str:
    """The country code and first digit of the number stay, the other digits are permuted."""
    digits = re.sub(r"\D", "", found)
    if not 10 <= len(digits) <= 15:
        return found
    kept = 2 if found[0] == "+" else 1
    return _refill(found, digits[:kept] + permute_text(digits[kept:], key, "phone"))


def social_number(found: str, key: bytes) -> str:
    """US social security numbers in a valid range stay in it."""
    area, group, serial = (int(p) for p in found.split("-"))
    if not (0 < area < 900 and area != 666 and group and serial):
        return found
    value = permute(((area - 1 - (area > 666)) * 99 + group - 1) * 9999 + serial - 1, 898 * 99 * 9999, key, "social")
    value, serial = divmod(value, 9999)
    area, group = divmod(value, 99)
    return f"{area + 1 + (area >= 665):03d}-{group + 1:02d}-{serial + 1:04d}"


def mailbox(found: str, key: bytes) -> str:
    """Name and host are permuted apart, so people of one host stay together; the last label stays."""
    name, host = found.rsplit("@", 1)
    host, end = host.rsplit(".", 1)
    return f"{permute_text(name, key, 'name')}@{permute_text(host, key, 'host')}.{end}"


# What keys of common services begin with, and what follows.
_KEYS = (r"AKIA(?=[0-9A-Z]{16}\b)|gh[pousr]_(?=\w{20})|github_pat_(?=\w{20})|[prs]k_(?:live|test)_(?=\w{10})"
         r"|sk-(?=[\w-]*\d)(?=[\w-]{20})|xox[abeprs]-(?=[\w-]{10})|AIza(?=[\w-]{35})|glpat-(?=[\w-]{20})")
_SECRET = re.compile(rf"((?:[^=:]*[=:]\s*)?[\"']?(?:{_KEYS})?)(.*?)([\"']?)", re.S)


def secret(found: str, key: bytes) -> str:
    """Keys and passwords: letters and digits of the value are permuted, its label and the start of a known key stay."""
    before, value, after = _SECRET.fullmatch(found).groups()
    return before + permute_text(value, key, "secret", hexadecimal=not value.strip(_HEX)) + after


_LABEL = r"(?i:\b(?:password|passwd|pwd|secret|token|api[_-]?key|access[_-]?key)\b)[\"']?\s*"
_QUOTED = r"\"[^\"\n]{6,}\"|'[^'\n]{6,}'"
# What is looked for, by kind. Earlier kinds win where two could match. After a colon, a plain word may be prose:
# it counts as a secret only in quotes, with a digit or sign, or as all that follows "password:" on its line.
KINDS = {
    "secret": (rf"{_LABEL}(?:=\s*(?:{_QUOTED}|[^\s\"']{{6,}})"
               r"|:\s*(?:\"[^\"\s]{6,}\"|'[^'\s]{6,}'|(?=[^\s\"']*[\d!@#$%^&*_+=/~])[^\s\"']{6,}))"
               r"|(?i:\b(?:password|passwd|pwd)\b)\s*:\s*[^\s\"']{6,}(?=[ \t\r]*(?:\n|\Z))"
               rf"|\b(?:{_KEYS})[\w-]+", secret),
    "mailbox": (r"\b[\w.+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}\b", mailbox),
    "account": (r"\b(?:[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?"
                r"|[a-z]{2}\d{2}(?: ?[a-z0-9]{4}){2,7}(?: ?[a-z0-9]{1,3})?)\b", account),
    "card": (r"(?<![\d.-])\d(?:[ -]?\d){12,18}(?![\d-])", card),
    "long address": (r"(?<![\w:.])[0-9A-Fa-f]{0,4}:(?:[0-9A-Fa-f:]{0,33}[0-9A-Fa-f]|:)(?!\w|:\w|\.\d)", long_address),
    # Four numbers after "v" or "version" are no address.
    "address": (r"(?<![\d.])(?<![vV])(?<!(?i:version) )(?<!(?i:release) )(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)", address),
    "social": (r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])", social_number),
    "date": (r"(?<![\d./-])(?:\d{4}([-/.])\d{1,2}\1\d{1,2}|\d{1,2}([-/.])\d{1,2}\2\d{4})(?![\d/-])", date),
    "phone": (r"\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d(?:[ .-]?\d){5,11}(?!\d)"
              r"|(?<![\d(])\(\d{3}\) ?\d{3}[ .-]\d{4}(?!\d)|(?<![\d.-])\d{3}[.-]\d{3}[.-]\d{4}(?![\d-])", phone),
}
# Kinds whose pattern may run on into a number that follows, with the groups that a shorter value must have.
RUN_ON = {
    "account": re.compile(r".*", re.S),
    "card": re.compile(r"\d{13,19}|\d{4}([ -])\d{4}\1\d{4}\1\d{4}(?:\1\d{1,3})?|\d{4}([ -])\d{6}\2\d{4,5}"),
    "phone": re.compile(r".*", re.S),
}
# A cheap look for what every kind has: the text between holds none of these.
_HINT = re.compile(r"\d|@|(?i:password|passwd|pwd|secret|token|key)|gh[pousr]_|github_pat_|[prs]k_|xox|AIza|AKIA|glpat-")


class Pseudonymizer:
    """Replaces every value of the known kinds in a text."""

    def __init__(self, key: bytes):
        # Patterns refer to own groups by number, so each is compiled by itself.
        self.kinds = {name: (re.compile(pattern), Memo(lambda found, f=replace: f(found, key)))
                      for name, (pattern, replace) in KINDS.items()}

    def replace(self, text: str) -> tuple[str, int]:
        """The new text and the number of values replaced."""
        if not _HINT.search(text):
            return text, 0
        spans: list[tuple[int, int, str]] = []
        for name, (pattern, new) in self.kinds.items():
            taken, at, tried = list(spans), 0, 0
            while m := pattern.search(text, at):
                start, at = m.start(), m.end()
                inside = start < tried
                for end in self._ends(name, text, m, inside):
                    found = text[start:end]
                    if all(end <= a or b <= start for a, b, _ in taken) and (value := new[found]) != found:
                        spans.append((start, end, value))
                        at = end
                        break
                else:
                    if name in RUN_ON:  # the value may begin after a number in front of it
                        at, tried = start + 1, tried if inside else m.end()
        out, at = [], 0
        for a, b, value in sorted(spans):
            out += [text[at:a], value]
            at = b
        return "".join([*out, text[at:]]), len(spans)

    def _ends(self, name: str, text: str, m: re.Match, inside: bool) -> list[int]:
        """Where the value that begins with a match may end, likeliest first: its end, or a sign between its numbers.

        Ends within a number with points or hyphens come last. inside: the match
        begins within an earlier one, so it must have the usual groups as well.
        """
        if name not in RUN_ON:
            return [m.end()]
        pattern, start = self.kinds[name][0], m.start()
        ends = [k for k in range(m.end() - 1, start, -1) if not text[k].isalnum() and text[k - 1].isalnum()
                and RUN_ON[name].fullmatch(text, start, k) and pattern.fullmatch(text, start, k)]
        if not inside or RUN_ON[name].fullmatch(m[0]):
            ends.insert(0, m.end())
        return sorted(ends, key=lambda k: bool(re.match(r"[.-]\d", text[k:k + 2])))


def pseudonymize(documents: DataFrame, key: bytes, text_column: str = "text",
                 count_column: str | None = None) -> DataFrame:
    """The same rows and columns with personal values in the text replaced.

    key: secret of at most 64 bytes; equal keys give equal pseudonyms. Null and
    empty texts stay as they are. count_column, if given, is a new column with
    the number of values replaced; it must not be a column of documents.
    """
    if count_column in documents.columns:
        raise ValueError(f"documents has a column {count_column}")
    at = documents.columns.index(text_column)
    rows = documents.select(*[F.col(f"`{c}`").cast("string").alias(c) if c == text_column else f"`{c}`"
                              for c in documents.columns])

    def replace(batches):
        worker = Pseudonymizer(key)
        for batch in slices(batches):
            done = [(None, 0) if t is None else worker.replace(t) for t in batch.column(at).to_pylist()]
            columns = list(batch.columns)
            columns[at] = pa.array([t for t, _ in done], pa.string())
            names = list(batch.schema.names)
            if count_column:
                columns.append(pa.array([n for _, n in done], pa.int64()))
                names.append(count_column)
            yield pa.RecordBatch.from_arrays(columns, names)

    added = [T.StructField(count_column, T.LongType())] if count_column else []
    return map_batches(rows, replace, T.StructType([*rows.schema.fields, *added]))
