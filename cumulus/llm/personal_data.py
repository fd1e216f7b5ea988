"""Personal data in texts: patterns propose, checksums confirm, context scores.

Patterns propose spans, checks (octet range, digit count, Luhn, mod 97)
confirm them, and words near a span raise its score.  E-mail and IP addresses,
long card numbers and international phone numbers stand on their own; the
other kinds need their checksum or a telling word nearby to reach the limit.
All of it is column expressions on one scan, without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cumulus.llm.spans import located, matches


@dataclass(frozen=True)
class Kind:
    """One kind of personal data: what proposes it, what confirms it and which words make it likelier."""

    name: str
    pattern: str
    valid: Callable[[Column], Column]
    score: float
    context: str


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _luhn(match: Column) -> Column:
    return F.call_function("luhn_check", _digits(match))


def mod97(match: Column) -> Column:
    """Whether an account number's check digits are right: moved to the end, letters as 10 to 35, the rest by 97 is 1."""
    plain = F.replace(match, F.lit(" "), F.lit(""))
    turned = F.split(F.concat(F.substr(plain, F.lit(5)), F.left(plain, F.lit(4))), "")
    value = lambda c: F.when(c.rlike("[0-9]"), F.ascii(c) - 48).otherwise(F.ascii(c) - 55)
    rest = F.aggregate(turned, F.lit(0), lambda r, c: F.when(c == "", r).otherwise(
        (r * F.when(c.rlike("[0-9]"), 10).otherwise(100) + value(c)) % 97))
    return rest == 1


#: Digits with single spaces or hyphens between them: a whole run, of the given number of digits.
def _digit_run(least: int, most: int) -> str:
    return rf"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?+[0-9]){{{least - 1},{most - 1}}}+(?![ -]?[0-9])"


# A possessive quantifier (++) never gives characters back, which keeps long runs linear.  \G lets a match begin
# where the last one ended, in the midst of a run.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"
#: Length of account numbers by country, as in the public registry of their formats.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST", 26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC",
    32: "LC", 33: "RU"}


def _account_number(length: int, countries: str) -> str:
    """Groups of four, maybe with spaces between them; the length tells where the number ends and the next word begins."""
    fours, rest = divmod(length - 4, 4)
    return f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{{fours}}}" + (f" ?[A-Z0-9]{{{rest}}}" if rest else "")


IBAN = f"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join(_account_number(*kind) for kind in IBAN_LENGTHS.items())})(?![A-Za-z0-9])"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

STANDALONE = (
    Kind("email", EMAIL, lambda m: F.lit(True), 0.7, "mail|contact|write|reach"),
    Kind("ip", IP, lambda m: m.rlike(rf"\A{OCTET}(?:\.{OCTET}){{3}}\z"), 0.5, r"\bip\b|address|host|server|login"),
    Kind("card", _digit_run(16, 19), _luhn, 0.7, "card|visa|credit|debit|payment"),
    Kind("phone", PHONE, lambda m: F.length(_digits(m)).between(8, 15), 0.6, "phone|call|tel|mobile|fax"),
)
#: Of these only spans with a score of at least ``LIMIT`` count; a telling word nearby adds ``CONTEXT_SCORE``.
SCORED = (
    Kind("iban", IBAN, mod97, 0.6, "iban|account|bank|konto|compte|cuenta"),
    Kind("short_card", _digit_run(13, 15), _luhn, 0.3, "card|visa|amex|credit|debit|payment"),
    Kind("social_security", r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])",
         lambda m: F.lit(True), 0.3, r"\bssn\b|social security"),
)
LIMIT = 0.5
CONTEXT_SCORE = 0.3
CONTEXT_CHARS = 40


def _confirmed(kind: Kind, text: Column, found: Column) -> Column:
    spans = F.transform(
        F.filter(located(text, kind.pattern, found, CONTEXT_CHARS), lambda s: kind.valid(s["match"])),
        lambda s: F.struct(F.lit(kind.name).alias("kind"), s["start"], s["end"], s["match"], F.when(
            F.lower(s["near"]).rlike(kind.context), kind.score + CONTEXT_SCORE).otherwise(kind.score).alias("score")))
    return spans if kind in STANDALONE else F.filter(spans, lambda s: s["score"] >= LIMIT)


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document with its personal data: (id_col, spans).

    ``spans`` is an array of (kind, start, end, match, score), by kind in the
    order above and then by start; positions count code points and ends are
    exclusive.  Each kind is searched leftmost and non-overlapping; a match
    that fails its check is dropped.  A null or empty text has no spans.  Rows
    are independent: repeated rows and null ids come back as they are, and
    other columns are ignored.
    """
    kinds = STANDALONE + SCORED
    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                        *(matches(F.col(text_col), k.pattern).alias(k.name) for k in kinds))
    spans = F.concat(*(_confirmed(k, F.col("text"), F.col(k.name)) for k in kinds))
    return found.select(F.col("id").alias(id_col), spans.alias("spans"))
