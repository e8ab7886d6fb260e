"""Find and mask personal data with regular expressions, checksums and context.

Patterns propose spans, validators (digit counts, Luhn, mod 97) confirm them and
words near a span adjust its score.  Everything is built from DataFrame
functions.  A pattern's matches and the text between them alternate, so the
position of every match follows from running lengths, at a cost that grows with
the text and its matches."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

# Each pattern starts a match only where a longest run starts or where the
# previous match ended, and never gives characters back, so that long runs of
# digits or letters take linear time.
_LOCAL = r"[A-Za-z0-9._%+-]"
EMAIL = rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){15,18}(?![ -]?[0-9])"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
# Length of an account number by country: a match ends with the number and takes
# in no capitals or digits that follow it.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}
_ACCOUNTS = "|".join(rf"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{size - 4}}}"
                     for size, codes in IBAN_LENGTHS.items())
IBAN = rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{_ACCOUNTS})(?![A-Za-z0-9])"
OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def luhn_valid(match: Column) -> Column:
    """Whether the digits of ``match`` pass the Luhn check."""
    digits = F.split(F.reverse(_digits(match)), "")
    doubled = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        F.when(d.cast("int") > 4, d.cast("int") * 2 - 9).otherwise(d.cast("int") * 2)))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + F.coalesce(d, F.lit(0))) % 10 == 0


def iban_valid(match: Column) -> Column:
    """Whether an account number's characters, letters counting from 10 and the
    first four moved to the end, leave 1 modulo 97."""
    plain = F.replace(match, F.lit(" "), F.lit(""))
    letters = F.split(F.concat(F.substr(plain, F.lit(5)), F.substr(plain, F.lit(1), F.lit(4))), "")

    def step(rest: Column, letter: Column) -> Column:
        value = F.when(letter >= "A", F.ascii(letter) - 55).otherwise(F.ascii(letter) - 48)
        return F.when(letter == "", rest).otherwise((rest * F.when(letter >= "A", 100).otherwise(10) + value) % 97)

    return (F.length(plain) <= 34) & (F.aggregate(letters, F.lit(0), step) == 1)


@dataclass(frozen=True)
class Kind:
    """A kind of personal data: ``needs`` is a string without which no match
    exists, ``context`` a pattern of words that make a match more likely."""

    name: str
    pattern: str
    needs: str | None
    valid: object
    score: float
    context: str


KINDS = (
    Kind("email", EMAIL, "@", lambda m: F.lit(True), 0.9, "e-?mail|contact|write|reply"),
    Kind("ip", IP, ".", lambda m: m.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$"), 0.6, r"\bip\b|address|server|host|login"),
    Kind("card", CARD, None, luhn_valid, 0.8, "card|visa|credit|pay|amex"),
    Kind("phone", PHONE, "+", lambda m: F.length(_digits(m)).between(8, 15), 0.7, "phone|call|tel|mobile|fax"),
    Kind("iban", IBAN, None, iban_valid, 0.8, "iban|bank|account|transfer"),
)
REACH = 40


def _split(text: Column, kind: Kind) -> tuple[Column, Column]:
    """The text between the pattern's matches, and the matches."""
    between, matches = F.split(text, kind.pattern, -1), F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    if kind.needs:
        some = F.contains(text, F.lit(kind.needs))
        between = F.when(some, between).otherwise(F.array(text))
        matches = F.when(some, matches).otherwise(F.array().cast("array<string>"))
    return between, matches


def find_personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, spans)`` per document, ``spans`` being an array of ``(kind,
    start, end, score)`` by kind (in the order of :data:`KINDS`) and start, in
    code points, ``end`` exclusive.

    Matches of a kind never overlap and are taken from the left; one that fails
    its validator is dropped and its characters are not tried again.  The score
    is the kind's own plus 0.1 if a context word stands within 40 characters
    before the match.  Null and empty texts have no spans.  Repeated rows each
    get their result, other columns are ignored, an empty table gives an empty
    result."""
    full = F.coalesce(F.col(text).cast("string"), F.lit(""))
    rows = docs.select(F.col(doc_id).alias("doc_id"), full.alias("text"))
    parts = {}
    for kind in KINDS:
        between, matches = _split(F.col("text"), kind)
        parts[f"{kind.name}_between"], parts[f"{kind.name}_matches"] = between, matches
    rows = rows.select("doc_id", *[_spans(kind, parts[f"{kind.name}_between"], parts[f"{kind.name}_matches"])
                                   .alias(kind.name) for kind in KINDS])
    return rows.select("doc_id", F.concat(*[kind.name for kind in KINDS]).alias("spans"))


def _spans(kind: Kind, between: Column, matches: Column) -> Column:
    """Positions from running lengths: each match starts after all text and
    matches before it."""
    pieces = F.arrays_zip(F.transform(between, lambda b: F.struct(
        F.length(b).alias("size"), F.lower(F.right(b, F.lit(REACH))).alias("before"))).alias("b"), matches.alias("m"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(
        "array<struct<kind:string,start:int,end:int,score:double>>").alias("found"))

    def step(state: Column, piece: Column) -> Column:
        at = state["at"] + piece["b"]["size"]
        end = at + F.coalesce(F.length(piece["m"]), F.lit(0))
        score = F.lit(kind.score) + F.when(piece["b"]["before"].rlike(kind.context), 0.1).otherwise(0.0)
        span = F.struct(F.lit(kind.name).alias("kind"), at.alias("start"), end.alias("end"), score.alias("score"))
        hit = piece["m"].isNotNull() & kind.valid(piece["m"])
        return F.struct(end.alias("at"), F.when(hit, F.concat(state["found"], F.array(span)))
                        .otherwise(state["found"]).alias("found"))

    found = F.aggregate(pieces, start, step, lambda state: state["found"])
    return F.when(F.size(matches) > 0, found).otherwise(start["found"])


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with every confirmed span of ``text`` replaced by its kind in
    angle brackets, kind after kind.  Other text, null texts and all other
    columns stay as they are."""
    for kind in KINDS:
        docs = docs.withColumn(text, _masked(F.col(text), kind))
    return docs


def _masked(text: Column, kind: Kind) -> Column:
    between, matches = _split(text, kind)
    masked = F.transform(matches, lambda m: F.when(kind.valid(m), f"<{kind.name.upper()}>").otherwise(m))
    joined = F.transform(F.arrays_zip(between.alias("b"), masked.alias("m")),
                         lambda p: F.concat(p["b"], F.coalesce(p["m"], F.lit(""))))
    return F.when(F.size(matches) > 0, F.array_join(joined, "")).otherwise(text)
