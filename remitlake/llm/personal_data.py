"""Find personal data: patterns propose spans, checksums confirm them, nearby words adjust the score."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from remitlake.llm.common import read_documents

#: Characters on either side of a span that are searched for context words.
CONTEXT = 48
#: Spans that score below this are not reported.
THRESHOLD = 0.5
NOT_DIGITS = re.compile(r"[^0-9]+")


def luhn(span: str) -> bool:
    """Whether the digits pass the Luhn check that payment cards carry."""
    digits = [int(d) for d in NOT_DIGITS.sub("", span)][::-1]
    return sum(digits[::2]) % 10 == -sum(sum(divmod(2 * d, 10)) for d in digits[1::2]) % 10


def mod97(span: str) -> bool:
    """Whether a bank account number passes the mod-97 check: its first four characters moved last leave 1."""
    plain = span.replace(" ", "").upper()
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def digits_between(least: int, most: int) -> Callable[[str], bool]:
    return lambda span: least <= len(NOT_DIGITS.sub("", span)) <= most


#: Countries by the length of their account numbers, those that use the format unregistered included.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}


def account_number() -> re.Pattern:
    """Account numbers of exactly their country's length, in one piece or in groups of four."""
    kinds = []
    for length, countries in ACCOUNT_LENGTHS.items():
        fours, rest = divmod(length - 4, 4)
        last = rf"\x20?[A-Z0-9]{{{rest}}}" if rest else ""
        kinds.append(rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{{fours}}}{last}")
    return re.compile(rf"\b(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join(kinds)})\b")


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    ``needs`` is a character every match holds, so texts without it are skipped.
    ``certain`` kinds are reported whenever their check passes; the others need
    ``score`` plus ``0.4`` for a context word to reach the threshold.
    """

    name: str
    pattern: re.Pattern | regex.Pattern
    check: Callable[[str], bool]
    score: float
    context: re.Pattern
    needs: str = ""
    certain: bool = False


def from_start_of(characters: str, rest: str) -> regex.Pattern:
    """``characters`` once or more, then ``rest``, searched only from where a run of them starts.

    A match that fails there fails from every later character of the run as well, so long
    runs take linear time.  A run cut by the match before it starts at that match's end.
    """
    return regex.compile(rf"(?:\G|(?<![{characters}]))[{characters}]++{rest}")


def words(*found: str) -> re.Pattern:
    return re.compile(r"\b(?:" + "|".join(found) + r")\b", re.IGNORECASE)


KINDS = (
    Kind("email", from_start_of("A-Za-z0-9._%+-", r"@[A-Za-z0-9-]++(\.[A-Za-z0-9-]+)+"), lambda s: True,
         0.9, words("e-?mail", "mail", "contact", "correo", "courriel"), "@", True),
    Kind("ip", from_start_of("0-9", r"(\.[0-9]++)(\.[0-9]++)(\.[0-9]+)"),
         lambda s: all(len(p := part.lstrip("0")) <= 3 and int(p or 0) <= 255 for part in s.split(".")),
         0.6, words("ip", "address", "host", "server", "adresse"), ".", True),
    Kind("card", re.compile(r"[0-9]([\x20-]?[0-9])+"), lambda s: digits_between(13, 19)(s) and luhn(s),
         0.7, words("card", "visa", "mastercard", "credit", "karte", "carte", "tarjeta"), "", True),
    Kind("phone", re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"), digits_between(9, 15),
         0.7, words("phone", "tel", "call", "mobile", "fax", "telefon", "téléphone", "teléfono"), "+", True),
    Kind("iban", account_number(), mod97,
         0.6, words("iban", "account", "bank", "konto", "compte", "cuenta")),
    Kind("local_phone", re.compile(r"(?<![+0-9.-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}\b(?![.-]?[0-9])"),
         digits_between(10, 10), 0.2, words("phone", "tel", "call", "mobile", "fax", "telefon", "téléphone", "teléfono")),
)
BASE_KINDS = tuple(k.name for k in KINDS if k.certain)
HAS_DIGIT = re.compile(r"[0-9]")


def find(text: str) -> Iterator[tuple[str, int, int, float]]:
    """``kind``, ``start``, ``end`` (exclusive) and score of every confirmed span, by kind, then start."""
    has_digit = HAS_DIGIT.search(text) is not None
    for kind in KINDS:
        if (kind.needs and kind.needs not in text) or (kind.name != "email" and not has_digit):
            continue
        for match in kind.pattern.finditer(text):
            if not kind.check(match[0]):
                continue
            start, end = match.span()
            near = text[max(0, start - CONTEXT) : start] + "\n" + text[end : end + CONTEXT]
            score = min(1.0, kind.score + 0.4 * (kind.context.search(near) is not None))
            if kind.certain or score >= THRESHOLD:
                yield kind.name, start, end, round(score, 2)


SPANS = "array<struct<kind:string,start:int,end:int,score:double>>"


def spans(text: Column) -> Column:
    """All personal data in a text column, with positions in characters; empty for null and empty texts."""

    @F.pandas_udf(SPANS)
    def search(texts: pd.Series) -> pd.Series:
        return pd.Series([
            [dict(zip(("kind", "start", "end", "score"), found)) for found in find(t or "")] for t in texts
        ], dtype=object)

    return search(text)


def _joined(found: Column) -> Column:
    as_text = F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))
    return F.array_join(as_text, ",")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``found``: the spans of every document; other columns are ignored."""
    return docs.select("doc_id", spans(F.col("text")).alias("found"))


def personal_data_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, counts by kind, a digest of the certain spans, and all spans with their scores."""
    found = find_personal_data(read_documents(spark, folder))
    base = F.filter("found", lambda s: s["kind"].isin(*BASE_KINDS))
    kinds = F.transform("found", lambda s: s["kind"])
    counts = [
        (F.size("found") - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS
    ]
    scores = F.array_join(F.transform("found", lambda s: s["score"].cast("string")), ",")
    return found.select(
        "doc_id", *counts, F.sha2(_joined(base), 256).alias("base_sha256"), _joined(F.col("found")).alias("spans"),
        scores.alias("scores"),
    )
