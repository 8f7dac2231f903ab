"""Finding and masking personal data with Spark's own expressions.

Regular expressions propose spans, checksums confirm them (Luhn for cards,
mod 97 for bank accounts) and context words shortly before or after a span
raise its score, and that of others of its kind close to it, so one heading
serves a whole list. Emails, network addresses, cards and phone numbers always count; bank
accounts and social security numbers need a score of ``THRESHOLD``.

A bank account number has the length that its country sets, whatever follows it.

Positions are code points, end exclusive. Matches are leftmost and don't
overlap within a kind. Possessive repeats and the look-behind only keep the
matcher from trying again inside a run that has failed; they match the same.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

THRESHOLD = 0.6
#: Characters before and after a span in which a context word counts, and at most between spans that share their context.
NEAR = 40
SPAN = "struct<start:int,rank:int,end:int,kind:string,score:double>"


@dataclass(frozen=True)
class Kind:
    name: str
    pattern: str
    #: Cheap condition that every text with a match meets.
    hint: str
    score: float
    context: str
    base: bool = True
    #: Characters after which the search goes on, if not those of the whole match; the pattern then looks ahead and captures the match.
    step: int | None = None


#: Countries by the length of their bank account numbers.
ACCOUNTS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD", 28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}
ACCOUNT = "|".join(rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length - 4}}}" for length, countries in ACCOUNTS.items())
PART = r"0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2}|)"
KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@", 0.9, "mail|contact"),
    Kind("ip", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"[0-9]\.[0-9]++\.[0-9]", 0.7, r"\bip\b|address|host|server"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", r"[0-9](?:[\x20-]?[0-9]){13}", 0.9, "card|visa|payment"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]", 0.7, "phone|tel|call|mobile"),
    Kind("iban", rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?=({ACCOUNT})(?![A-Za-z0-9]))[A-Z]{{2}}", "[A-Z]{2}[0-9]{2}", 0.8, "iban|account|bank", False, 2),
    Kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", "[0-9]{3}-[0-9]{2}-[0-9]{4}", 0.3, "ssn|social security", False),
)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether a string of at most 19 digits passes the Luhn check."""
    def place(i: Column) -> Column:
        digit = F.substr(digits, F.length(digits) - i, F.lit(1)).cast("int")
        twice = F.when(i % 2 == 1, digit * 2).otherwise(digit)
        return F.when(twice > 9, twice - 9).otherwise(twice)
    return F.aggregate(F.transform(F.sequence(F.lit(0), F.length(digits) - 1), place), F.lit(0), lambda a, x: a + x) % 10 == 0


def _mod_97(account: Column) -> Column:
    """Whether a bank account number leaves 1, its first four characters moved to the end and letters read as 10 to 35."""
    plain = F.replace(account, F.lit(" "), F.lit(""))
    moved = F.concat(F.substr(plain, F.lit(5)), F.substr(plain, F.lit(1), F.lit(4)))

    def add(rest: Column, char: Column) -> Column:
        code = F.ascii(char)
        return F.when(code < 58, (rest * 10 + code - 48) % 97).otherwise((rest * 100 + code - 55) % 97)
    return F.aggregate(F.split(moved, "(?!^|$)"), F.lit(0), add) == 1


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(rf"^(?:{PART}\.){{3}}{PART}$")
    if kind == "card":
        return F.when(F.length(_digits(value)).between(14, 19), _luhn(_digits(value))).otherwise(False)
    if kind == "phone":
        return F.length(_digits(value)).between(10, 15)
    return _mod_97(value) if kind == "iban" else F.lit(True)


def _shared(found: Column) -> Column:
    """The spans of one kind, last first, each with the context of a close one after it."""
    def step(done: Column, span: Column) -> Column:
        later = F.get(done, F.size(done) - 1)
        score = F.when(later["start"] - span["end"] <= NEAR, F.greatest(span["score"], later["score"])).otherwise(span["score"])
        return F.concat(done, F.array(span.withField("score", score))).cast(f"array<{SPAN}>")
    return F.aggregate(F.reverse(found), F.array().cast(f"array<{SPAN}>"), step)


def _found(text: Column, rank: int, kind: Kind) -> Column:
    """The spans of one kind, last first; texts between matches tell where each match stands."""
    pattern = F.lit(kind.pattern)
    between, matches = F.split(text, kind.pattern, -1), F.regexp_extract_all(text, pattern, F.lit(0 if kind.step is None else 1))
    pairs = F.arrays_zip(between.alias("before"), matches.alias("match"), F.slice(between, 2, F.size(between)).alias("after"))
    state = f"struct<at:int,until:int,near:boolean,spans:array<{SPAN}>>"
    start = F.struct(F.lit(0).alias("at"), F.lit(0).alias("until"), F.lit(False).alias("near"), F.array().cast(f"array<{SPAN}>").alias("spans")).cast(state)

    def step(done: Column, pair: Column) -> Column:
        before, match = pair["before"], pair["match"]
        begin = done["at"] + F.length(before)
        end = begin + F.length(match)
        found = match.isNotNull() & (begin >= done["until"]) & _valid(kind.name, match)
        rest = F.lit(0) if kind.step is None else F.length(match) - kind.step  # of the match, in the text after it
        around = F.concat_ws("\n", F.substr(before, F.greatest(F.length(before) - NEAR + 1, F.lit(1))), F.substr(pair["after"], rest + 1, F.lit(NEAR)))
        context = F.lower(around).rlike(kind.context) | (done["near"] & (F.length(before) <= NEAR))
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind.name).alias("kind"),
                        (F.lit(kind.score) + F.when(context, 0.3).otherwise(0.0)).alias("score"))
        more = F.when(found, F.concat(done["spans"], F.array(span))).otherwise(done["spans"])
        after = begin + F.coalesce(F.length(match) if kind.step is None else F.lit(kind.step), F.lit(0))
        return F.struct(after.alias("at"), F.when(found, end).otherwise(done["until"]).alias("until"), context.alias("near"), more.alias("spans")).cast(state)
    spans = F.aggregate(pairs, start, step, lambda done: done["spans"])
    return F.when(text.rlike(kind.hint), _shared(spans)).otherwise(F.array().cast(f"array<{SPAN}>"))


def spans(text: Column) -> Column:
    """All spans of personal data in a text, by start, then kind."""
    every = F.concat(*(_found(text, rank, kind) for rank, kind in enumerate(KINDS)))
    return F.array_sort(F.filter(every, lambda s: (s["rank"] < sum(k.base for k in KINDS)) | (s["score"] >= THRESHOLD)))


def _listed(found: Column) -> Column:
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Counts and places of the personal data in every whole text; a null or empty text has none.

    ``spans`` lists all as kind:start:end, ``base_sha256`` is the digest of that
    list without the kinds that need a context or a check beyond the base rules.
    """
    found = docs.select(doc_id, spans(F.coalesce(F.col(text), F.lit(""))).alias("found"))
    base = F.filter("found", lambda s: s["rank"] < sum(k.base for k in KINDS))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(doc_id, *(count(k.name) for k in KINDS if k.base), F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"))


def masked(text: Column) -> Column:
    """The text with each span of personal data replaced by its kind in square brackets; null stays null."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out")).cast("struct<at:int,out:string>")

    def step(done: Column, span: Column) -> Column:
        fresh = span["start"] >= done["at"]  # a span that overlaps the one before only widens it
        label = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
        out = F.when(fresh, F.concat(done["out"], F.substr(text, done["at"] + 1, span["start"] - done["at"]), label)).otherwise(done["out"])
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), out.alias("out")).cast("struct<at:int,out:string>")
    return F.aggregate(spans(text), start, step, lambda done: F.concat(done["out"], F.substr(text, done["at"] + 1)))
