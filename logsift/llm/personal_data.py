"""Personal data in texts: patterns propose spans, checksums confirm them, context scores them.

Everything is a built-in SQL function, so the scan stays inside the JVM and needs no shuffle.

A span's place is found without a matcher that reports offsets: splitting the text at a
pattern gives the stretches between its matches, and the running length of stretches and
matches is where each match starts. Positions count code points, ends are exclusive.

The patterns use possessive loops and a "start of run" guard (`\\G` or no such character
before). They find what the plain greedy form finds, in time linear in the text, also for
runs of a million letters or digits.

Defined results: a null or empty text has no spans; repeated rows are treated alike and
each keeps its row; other columns pass through untouched.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Elements per inner step of the running sum; keeps it near-linear for texts with very many matches
RUN_BLOCK = 256
# Characters before a match that are searched for context words
CONTEXT_CHARS = 48


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn_valid(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn checksum."""

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, -i, F.lit(1)).cast("int")
        doubled = digit * 2
        return total + F.when(i % 2 == 1, digit).when(doubled > 9, doubled - 9).otherwise(doubled)

    total = F.aggregate(F.sequence(F.lit(1), F.greatest(F.length(digits), F.lit(1))), F.lit(0), add)
    return (F.length(digits) > 0) & (total % 10 == 0)


def mod97_valid(account: Column) -> Column:
    """Whether an international bank account number passes its mod-97 checksum."""
    compact = F.upper(F.regexp_replace(account, " ", ""))
    turned = F.concat(F.substring(compact, F.lit(5), F.length(compact)), F.substring(compact, F.lit(1), F.lit(4)))

    def add(rest: Column, char: Column) -> Column:
        code = F.ascii(char)
        return F.when(code >= 65, (rest * 100 + code - 55) % 97).otherwise((rest * 10 + code - 48) % 97)

    return F.aggregate(F.split(turned, ""), F.lit(0), lambda r, c: F.when(c == "", r).otherwise(add(r, c))) == 1


def _address_valid(value: Column) -> Column:
    part = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
    return F.regexp_like(value, F.lit(rf"\A{part}(?:\.{part}){{3}}\z"))


def _length_between(value: Column, low: int, high: int) -> Column:
    return F.length(_digits(value)).between(low, high)


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    `needs` is a pattern a text must contain for the full pattern to be tried. `prior` is the
    score of a confirmed span, moved up or down by context words. Spans of kinds with
    `keep_from` above 0 are reported only from that score on.
    """

    name: str
    pattern: str
    needs: str
    valid: Callable[[Column], Column]
    prior: float
    raised_by: str
    lowered_by: str = "(?!)"
    keep_from: float = 0.0


KINDS = (
    Kind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        lambda v: F.lit(True),
        0.9,
        r"mail|contact|write to|reach",
        r"example|noreply|no-reply",
    ),
    Kind(
        "ip",
        r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        r"[0-9]\.[0-9]",
        _address_valid,
        0.6,
        r"\bip\b|address|host|server|from|login",
        r"version|release|build|section",
    ),
    Kind(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        "[0-9]",
        lambda v: _length_between(v, 16, 19) & luhn_valid(_digits(v)),
        0.8,
        r"card|visa|master|amex|credit|debit|pay",
        r"order|tracking|invoice|isbn",
    ),
    Kind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        r"\+[0-9]",
        lambda v: _length_between(v, 8, 15),
        0.7,
        r"phone|tel|call|mobile|fax|whatsapp",
        r"offset|utc|gmt",
    ),
    Kind(
        "iban",
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:[\x20]?[A-Z0-9]{4}){2,7}(?:[\x20]?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
        r"[A-Z]{2}[0-9]{2}",
        mod97_valid,
        0.9,
        r"iban|bank|account|konto|compte|cuenta",
        keep_from=0.5,
    ),
    Kind(
        "national_id",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        "[0-9]-[0-9]{2}-[0-9]",
        lambda v: ~F.regexp_like(v, F.lit("^(?:000|666|9)|-00-|-0000$")),
        0.4,
        r"ssn|social security|national id|tax id",
        r"order|part|serial",
        keep_from=0.5,
    ),
    # a long run of letters and digits is a secret only where the text says so
    Kind(
        "secret",
        r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{20,}+",
        "[A-Za-z0-9_-]{20}",
        lambda v: F.regexp_like(v, F.lit("[0-9]")) & F.regexp_like(v, F.lit("[A-Za-z]")),
        0.4,
        r"token|secret|passw|api.?key|access.?key|private.?key|bearer|credential",
        r"commit|checksum|digest|sha-?[0-9]",
        keep_from=0.5,
    ),
)
# The kinds whose spans are always reported, with or without context
BASE_KINDS = ("email", "ip", "card", "phone")


def _matches(text: Column, kind: Kind) -> Column:
    return F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))


def _score(kind: Kind, before: Column) -> Column:
    near = F.lower(before)
    raised = F.when(F.regexp_like(near, F.lit(kind.raised_by)), F.lit(0.1)).otherwise(F.lit(0.0))
    lowered = F.when(F.regexp_like(near, F.lit(kind.lowered_by)), F.lit(0.3)).otherwise(F.lit(0.0))
    return F.round(F.lit(kind.prior) + raised - lowered, 2)


def _located(gaps: Column, matches: Column) -> Column:
    """Matches with their start, given the stretches of text before each."""
    items = F.zip_with(
        F.slice(gaps, F.lit(1), F.size(matches)),
        matches,
        lambda gap, value: F.struct(
            F.length(gap).alias("gap"), value.alias("value"), F.right(gap, F.lit(CONTEXT_CHARS)).alias("before")
        ),
    )
    found = "array<struct<start:int,value:string,before:string>>"
    blocks = F.transform(
        F.sequence(F.lit(0), F.floor((F.size(matches) - 1) / RUN_BLOCK).cast("int")),
        lambda b: F.slice(items, b * RUN_BLOCK + 1, F.lit(RUN_BLOCK)),
    )

    def place(run: Column, item: Column) -> Column:
        start = run["at"] + item["gap"]
        one = F.array(F.struct(start.alias("start"), item["value"].alias("value"), item["before"].alias("before")))
        return F.struct((start + F.length(item["value"])).alias("at"), F.concat(run["found"], one).alias("found"))

    def place_block(run: Column, block: Column) -> Column:
        empty = F.struct(run["at"].alias("at"), F.array().cast(found).alias("found"))
        placed = F.array(F.aggregate(block, empty, place))
        return F.transform(
            placed,
            lambda p: F.struct(p["at"].alias("at"), F.concat(run["found"], F.array(p["found"])).alias("found")),
        )[0]

    begin = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{found}>").alias("found"))
    return F.aggregate(blocks, begin, place_block, lambda run: F.flatten(run["found"]))


SPANS_TYPE = "array<struct<kind:string,start:int,end:int,value:string,score:double>>"


def spans_of(text: Column, kind: Kind) -> Column:
    """Confirmed spans of one kind in `text`, in order."""
    matches = _matches(text, kind)
    placed = _located(F.split(text, kind.pattern, -1), matches)
    confirmed = F.transform(
        F.filter(placed, lambda m: kind.valid(m["value"])),
        lambda m: F.struct(
            F.lit(kind.name).alias("kind"),
            m["start"].alias("start"),
            (m["start"] + F.length(m["value"])).alias("end"),
            m["value"].alias("value"),
            _score(kind, m["before"]).alias("score"),
        ),
    )
    if kind.keep_from > 0:
        confirmed = F.filter(confirmed, lambda s: s["score"] >= kind.keep_from)
    # trying the validator on the bare matches first spares most texts the placing
    hit = F.regexp_like(text, F.lit(kind.needs)) & F.exists(matches, kind.valid)
    return F.when(hit, confirmed.cast(SPANS_TYPE)).otherwise(F.array().cast(SPANS_TYPE))


def find_personal_data(docs: DataFrame, text: str = "text", out: str = "spans") -> DataFrame:
    """`docs` with a column `out`: an array of (kind, start, end, value, score), ordered by
    kind as listed in KINDS, then by start. Spans of different kinds may overlap."""
    body = F.coalesce(F.col(text), F.lit(""))
    return docs.withColumn(out, F.concat(*[spans_of(body, kind) for kind in KINDS]))


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """`docs` with every confirmed span in the text column replaced by its kind in brackets,
    e.g. `[EMAIL]`. A null text stays null."""
    for kind in KINDS:
        body = F.col(text)
        mark = F.lit(f"[{kind.name.upper()}]")

        def confirmed(gap: Column, value: Column, kind: Kind = kind) -> Column:
            good = kind.valid(value)
            if kind.keep_from > 0:
                good = good & (_score(kind, F.right(gap, F.lit(CONTEXT_CHARS))) >= kind.keep_from)
            return good

        matches = _matches(body, kind)
        gaps = F.split(body, kind.pattern, -1)
        # the last stretch has no match after it, so it is paired with null, which reads as ''
        joined = F.array_join(
            F.zip_with(
                gaps,
                matches,
                lambda gap, value: F.concat(
                    gap, F.when(value.isNull(), "").when(confirmed(gap, value), mark).otherwise(value)
                ),
            ),
            "",
        )
        hit = F.regexp_like(body, F.lit(kind.needs)) & F.exists(matches, kind.valid)
        docs = docs.withColumn(text, F.when(hit, joined).otherwise(body))
    return docs
