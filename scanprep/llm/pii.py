"""Personal data in text: patterns propose spans, checksums confirm them, words nearby adjust their score.

Everything is built-in Spark expressions. Patterns look at each character a
bounded number of times (possessive repeats, a look behind at the start of a
run), so long runs of digits or letters cost no more than prose.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters on either side of a span that are searched for its context words.
CONTEXT_CHARS = 40
# Matches that are placed together.
RUN = 128
VALID_SCORE, CONTEXT_SCORE, LEAST_SCORE = 0.3, 0.3, 0.5


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def luhn(match: Column) -> Column:
    """13 to 19 digits whose Luhn sum, every second digit from the right doubled, is a multiple of 10."""
    digits = F.reverse(_digits(match))
    places = F.filter(F.split(digits, ""), lambda d: d != "")
    values = F.transform(places, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)
    ))
    total = F.aggregate(values, F.lit(0), lambda s, v: s + v)
    return F.length(digits).between(13, 19) & (total % 10 == 0)


def mod97(match: Column) -> Column:
    """An account number whose rearranged digits, letters standing for 10 to 35, leave 1 when divided by 97."""
    code = F.regexp_replace(match, " ", "")
    turned = F.concat(F.substring(code, 5, 64), F.substring(code, 1, 4))
    chars = F.filter(F.split(turned, ""), lambda c: c != "")
    rest = F.aggregate(chars, F.lit(0), lambda s, c: F.when(c.between("0", "9"), s * 10 + F.ascii(c) - 48).otherwise(
        s * 100 + F.ascii(c) - 55
    ) % 97)
    return F.length(code).between(15, 34) & (rest == 1)


def _octets(match: Column) -> Column:
    def small(part: Column) -> Column:
        return (F.length(F.ltrim(part, F.lit("0"))) <= 3) & (F.coalesce(part.try_cast("bigint"), F.lit(0)) <= 255)

    return F.forall(F.split(match, "[.]"), small)


def _always(match: Column) -> Column:
    return F.lit(True)


@dataclass(frozen=True)
class Kind:
    """``score`` is what the pattern alone is worth; a ``basic`` kind is reported whenever its check passes."""

    name: str
    pattern: str
    check: object
    score: float
    context: str
    basic: bool = True


KINDS = (
    Kind(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        _always,
        0.6,
        "e-?mail|contact|write|courriel|correo",
    ),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _octets, 0.4, r"\bip\b|address|host|server|adresse"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9]){12,}+", luhn, 0.3, "card|visa|credit|carte|karte|tarjeta"),
    Kind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda m: F.length(_digits(m)).between(9, 15),
        0.4,
        r"phone|call|\btel\b|mobile|fax|telefon|tel[eé]fono",
    ),
    Kind(
        "iban",
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
        mod97,
        0.3,
        r"iban|account|bank|konto|compte|cuenta",
        basic=False,
    ),
    # The name of a credential with its value.
    Kind(
        "secret",
        r"(?i)(?<![a-z])(?:token|secret|passw(?:or)?d|pwd|api[_-]?key|access[_-]?key)[\x20\x22']{0,3}[:=][\x20\x22']{0,3}[a-z0-9/+_.-]{8,}",
        _always,
        0.6,
        "login|auth|credential",
        basic=False,
    ),
    # Nothing confirms such a number but the words around it.
    Kind(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        lambda m: ~F.substring(m, 1, 3).isin("000", "666") & (F.substring(m, 1, 1) != "9"),
        0.0,
        r"\bssn\b|social security",
        basic=False,
    ),
)


def _located(hits: Column, parts: Column) -> Column:
    """Matches with their places: the text between matches and the matches themselves add up to the positions.

    Appending to an array copies it, so matches are placed in runs of
    ``RUN``, each from where the runs before it end.
    """
    places = F.sequence(F.lit(0), F.floor((F.size(hits) - 1) / RUN).cast("int"))

    def run(number: Column) -> Column:
        return F.sequence(number * RUN, F.least((number + 1) * RUN, F.size(hits)) - 1)

    def length(number: Column) -> Column:
        return F.aggregate(run(number), F.lit(0), lambda n, i: n + F.length(F.get(parts, i)) + F.length(F.get(hits, i)))

    starts = F.aggregate(
        places, F.array(F.lit(0)), lambda known, number: F.array_append(known, F.element_at(known, -1) + length(number))
    )
    span = "array<struct<start: int, end: int, match: string, near: string>>"

    def step(state: Column, i: Column) -> Column:
        hit, before = F.get(hits, i), F.get(parts, i)
        at = state["at"] + F.length(before)
        near = F.concat(F.right(before, F.lit(CONTEXT_CHARS)), F.lit(" "), F.left(F.get(parts, i + 1), F.lit(CONTEXT_CHARS)))
        end = at + F.length(hit)
        found = F.struct(at.alias("start"), end.alias("end"), hit.alias("match"), near.alias("near"))
        return F.struct(end.alias("at"), F.array_append(state["found"], found).alias("found"))

    def placed(start: Column, number: Column) -> Column:
        first = F.struct(start.alias("at"), F.array().cast(span).alias("found"))
        return F.aggregate(run(number), first, step, lambda s: s["found"])

    return F.flatten(F.transform(F.slice(starts, F.lit(1), F.size(places)), placed))


def _spans(kind: Kind) -> Column:
    """The matches of one kind that pass its check, scored."""

    def scored(s: Column) -> Column:
        context = F.when(F.lower(s["near"]).rlike(kind.context), CONTEXT_SCORE).otherwise(0.0)
        score = F.lit(kind.score) + (0.0 if kind.check is _always else VALID_SCORE) + context
        return F.struct(
            F.lit(kind.name).alias("kind"),
            s["start"].alias("start"),
            s["end"].alias("end"),
            F.round(F.least(score, F.lit(1.0)), 2).alias("score"),
            F.lit(kind.basic).alias("basic"),
        )

    located = _located(F.col(f"_{kind.name}_hits"), F.col(f"_{kind.name}_parts"))
    found = F.filter(located, lambda s: kind.check(s["match"]))
    return F.transform(found, scored)


def find_spans(docs: DataFrame, kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """Add ``pii``: the spans found in ``text`` by kind as listed, then by place.

    A span has ``kind``, ``start`` and ``end`` (code points, end exclusive),
    ``score`` and ``basic``. Matches of one kind don't overlap; those of
    different kinds may. Null and empty texts have no spans. Other columns
    stay; rows are neither dropped nor merged.
    """
    kept = docs.columns
    text = F.coalesce("text", F.lit(""))
    found = docs.withColumns({f"_{k.name}_hits": F.regexp_extract_all(text, F.lit(k.pattern), F.lit(0)) for k in kinds})
    # The text between the matches is a column of its own, so it is cut out once and not for every match.
    between = {f"_{k.name}_parts": F.when(F.size(f"_{k.name}_hits") > 0, F.split(text, k.pattern, -1)) for k in kinds}
    found = found.withColumns(between)
    located = [F.when(F.size(f"_{k.name}_hits") > 0, _spans(k)) for k in kinds]
    none = F.array().cast("array<struct<kind: string, start: int, end: int, score: double, basic: boolean>>")
    every = F.concat(*(F.coalesce(c, none) for c in located))
    return found.select(*kept, F.filter(every, lambda s: s["basic"] | (s["score"] >= LEAST_SCORE)).alias("pii"))

