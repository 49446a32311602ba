"""Personal data replaced by keyed pseudonyms of the same format.

E-mail addresses, card and social security numbers, phone numbers, IP addresses,
IBANs and dates are found by pattern.  Those with a check digit or a limited
range are validated: other long numbers, such as order numbers, mostly stay.
A Feistel network under a secret key then permutes each value within its
format: a valid card number becomes another valid one, a date another date.
Equal values get equal pseudonyms in every document, however they are spaced.
"""

from __future__ import annotations

import re
import secrets
from collections.abc import Callable, Iterator
from datetime import date
from hashlib import shake_256

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noticiero.sources.tables import read_table

KEY_SETTING = "spark.noticiero.pseudonym.secret"
_FIRST_DAY, _DAYS = date(1900, 1, 1).toordinal(), 73_049

_LIKELY = re.compile(r"\d[\d ().:/-]{5,}\d|[A-Z]{2}\d\d[ A-Z\d]{11}")
_MAIL_NAME, _MAIL_HOST = re.compile(r"[\w.%+-]+"), re.compile(r"@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}")
_VALUE = re.compile(
    r"""(?<![\w.])(?:
    (?P<iban>[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?:[ ][A-Z\d]{4}){2,7}(?:[ ][A-Z\d]{1,3})?))
  | (?P<ip>\d{1,3}(?:\.\d{1,3}){3})(?!\.\d)
  | (?P<ymd>\d{4}-\d\d?-\d\d?)
  | (?P<dmy>\d\d?([./-])\d\d?\5\d{4})
  | (?P<phone>\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{1,4}(?:[ .-]?\d{2,4}){1,4}
      # American: ten digits
      | (?:1[ .-])?(?:\(\d{3}\)[ ]?|\d{3}[ .-])\d{3}[ .-]\d{4} | [2-9]\d{9}
      # French: a zero and nine digits in pairs; German and British: an area code with a zero
      | 0[1-9](?P<gap>[ .-])(?:\d\d(?P=gap)){3}\d\d | 0[1-9]\d{8,10}
      | (?:\(0[1-9]\d{1,4}\)[ ]?|0[1-9]\d{1,4}(?:[ ]?[/-][ ]?|[ ]))(?:\d{5,8}|\d{2,4}(?:[ -]\d{2,4}){1,3})
      # Spanish: nine digits
      | [6-9]\d\d(?:[ -]\d{3}){2} | [6-9]\d\d(?:[ -]\d\d){3} | [6-9]\d[ -]\d{3}(?:[ -]\d\d){2} | [6-9]\d{8})
  | (?P<card>\d{12,19}|\d{4}(?:[ -]\d{4}){3}(?:[ -]\d{1,3})?|\d{4}[ -]\d{6}[ -]\d{5})
  | (?P<social>\d{3}-\d\d-\d{4})
    )(?!(?!T\d\d)\w)  # a time may follow a date
    """,
    re.VERBOSE,
)


def permute(value: int, size: int, key: bytes) -> int:
    """A keyed permutation of the whole numbers below size: eight Feistel rounds, walked until inside."""
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    width, mask = (half + 7) // 8, (1 << half) - 1
    while True:
        left, right = value >> half, value & mask
        for step in range(8):
            digest = shake_256(key + bytes([step]) + right.to_bytes(width, "big")).digest(width)
            left, right = right, left ^ (int.from_bytes(digest, "big") & mask)
        value = left << half | right
        if value < size:
            return value


def _luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit of a card number."""
    twice = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(twice) + sum(map(int, digits[-1::-2]))) % 10 == 0


def _permute_text(text: str, key: bytes, keep: int = 0) -> str:
    """Permute ASCII letters and digits after the first `keep`, each within its kind; the rest stays."""
    kinds = {c: s for s in ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ") for c in s}
    spots = [i for i, c in enumerate(text) if c in kinds][keep:]
    value, size = 0, 1
    for i in spots:
        value, size = value * len(kinds[text[i]]) + kinds[text[i]].index(text[i]), size * len(kinds[text[i]])
    value, out = permute(value, size, key + "".join(kinds[text[i]][0] for i in spots).encode()), list(text)
    for i in reversed(spots):
        value, at = divmod(value, len(kinds[text[i]]))
        out[i] = kinds[text[i]][at]
    return "".join(out)


def _email(text: str, key: bytes) -> str:
    name, _, end = text.rpartition(".")
    return f"{_permute_text(name.lower(), key)}.{end}"


def _card(text: str, key: bytes) -> str | None:
    """A number with a right check digit becomes another one; digits after a whole card of 16 are not part of it."""
    right = lambda s: _luhn("".join(filter(str.isdigit, s)))
    for card in dict.fromkeys((text, text[:19])):
        if right(card):
            new = _permute_text(card, key)
            while not right(new):
                new = _permute_text(new, key)
            return new + text[len(card) :]
    return None


def _phone(text: str, key: bytes) -> str | None:
    digits = sum(map(str.isdigit, text))
    country = re.match(r"\+(\d+)(?=[ .-])", text)
    # a national number keeps its first digit, which tells its kind
    return _permute_text(text, key, len(country[1]) if country else text[0] != "+") if 8 <= digits <= 15 else None


def _ip(text: str, key: bytes) -> str | None:
    parts = [int(x) for x in text.split(".")]
    if max(parts) > 255:
        return None
    return ".".join(map(str, permute(int.from_bytes(bytes(parts), "big"), 1 << 32, key).to_bytes(4, "big")))


def _iban(text: str, key: bytes) -> str | None:
    left = lambda s: int("".join(str(int(c, 36)) for c in s[4:] + s[:4])) % 97
    plain = text.replace(" ", "")
    if left(plain) != 1:
        return None
    body = _permute_text(plain[4:], key)
    letters = iter(f"{plain[:2]}{98 - left(plain[:2] + '00' + body):02d}{body}")
    return "".join(c if c == " " else next(letters) for c in text)


def _date(text: str, key: bytes) -> str | None:
    """Day, month and year keep their places and, where padded, their width."""
    parts = re.split(r"([./-])", text)
    order = (0, 2, 4) if len(parts[0]) == 4 else (4, 2, 0)
    for year, month, day in (order, (order[0], order[2], order[1])):
        try:
            days = date(int(parts[year]), int(parts[month]), int(parts[day])).toordinal() - _FIRST_DAY
        except ValueError:
            continue
        if 0 <= days < _DAYS:
            new = date.fromordinal(permute(days, _DAYS, key) + _FIRST_DAY)
            for at, x in ((year, new.year), (month, new.month), (day, new.day)):
                parts[at] = str(x).zfill(len(parts[at]))
            return "".join(parts)
    return None


_RULES: dict[str, Callable[[str, bytes], str | None]] = {
    "iban": _iban, "ip": _ip, "ymd": _date, "dmy": _date, "card": _card, "social": _permute_text, "phone": _phone,
}


def _replace_emails(text: str, key: bytes) -> tuple[str, int]:
    """The text with new e-mail addresses, and their number.  Names are read back from the @, so long words cost no more than their length."""
    parts, done = [], 0
    for host in _MAIL_HOST.finditer(text):
        if name := _MAIL_NAME.match(text[done : host.start()][::-1]):
            start = host.start() - name.end()
            parts += [text[done:start], _email(text[start : host.end()], key)]
            done = host.end()
    return "".join([*parts, text[done:]]), len(parts) // 2


def pseudonymize(text: str, key: bytes) -> tuple[str, int]:
    """The text with its personal data replaced, and the number of values replaced."""
    found = 0
    if _LIKELY.search(text):
        parts, done, at = [], 0, 0
        while m := _VALUE.search(text, at):
            new = _RULES[m.lastgroup](m[0], key + m.lastgroup.replace("ymd", "date").replace("dmy", "date").encode())
            if new is None:
                at = m.start() + 1  # a value may begin within what is none
                continue
            parts += [text[done : m.start()], new]
            done = at = m.end()
            found += 1
        text = "".join([*parts, text[done:]])
    if "@" in text:
        text, emails = _replace_emails(text, key + b"email")
        found += emails
    return text, found


def pseudonymize_documents(docs: DataFrame, key: str, text: str = "text", count: str | None = "n_private") -> DataFrame:
    """docs with its text column pseudonymized, and in `count` how many values that were.

    A null text stays null with a count of 0; all other columns pass unchanged.
    `count` None leaves the columns of docs as they are.
    """
    rest = [c for c in docs.columns if c not in (text, count)]
    secret = key.encode()

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = [(None, 0) if t is None else pseudonymize(t, secret) for t in batch.column(0).to_pylist()]
            new = [pa.array([t for t, _ in pairs], pa.string()), pa.array([n for _, n in pairs], pa.int64())]
            yield pa.RecordBatch.from_arrays([*new, *batch.columns[1:]], ["_text", "_count", *rest])

    schema = ", ".join(["_text string", "_count long", *(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*rest).schema)])
    done = docs.select(F.col(text), *rest).mapInArrow(replace, schema)
    columns = [F.col("_text").alias(text) if c == text else F.col(c) for c in docs.columns if c != count]
    return done.select(*columns, *([F.col("_count").alias(count)] if count else []))


def session_key(spark: SparkSession) -> str:
    """The secret key named by the session.  Without one, a new random key links equal values within one run only."""
    return spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32)


def private_documents_tables(spark: SparkSession, root: str) -> DataFrame:
    """doc_id, text, n_private: every document with its personal data pseudonymized."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return pseudonymize_documents(docs, session_key(spark))
