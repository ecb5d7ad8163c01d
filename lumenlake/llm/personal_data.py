"""Personal data in texts, found and removed with Spark's built-in functions alone.

Regular expressions propose spans, checks such as the Luhn and mod-97 digits
confirm them, and words nearby raise or lower the score of the spans that a
pattern alone cannot settle.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPANS = "array<struct<start:bigint,end:bigint,value:string,before:string>>"

# Characters before a span, back to the last match, in which a context word counts.
CONTEXT = 40

# Arrays grow by being copied, so long ones are put together from pieces of this many spans.
TOGETHER = 128

# The least score of a span that is not certain by its form.
LEAST_SCORE = 0.6


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _ip_parts(value: Column) -> Column:
    part = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
    return F.regexp_like(value, F.lit(rf"^{part}(?:\.{part}){{3}}$"))


def _luhn(value: Column) -> Column:
    """13 to 19 digits whose weighted sum is a multiple of ten."""
    digits = _digits(value)

    def weighted(total: Column, i: Column) -> Column:
        digit = F.substring(F.reverse(digits), i, F.lit(1)).cast("int")
        doubled = F.when(digit > 4, 2 * digit - 9).otherwise(2 * digit)
        return total + F.when(i % 2 == 0, doubled).otherwise(digit)

    total = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), weighted)
    return F.when(F.length(digits).between(13, 19), total % 10 == 0).otherwise(False)


def _mod_97(value: Column) -> Column:
    """Bank account numbers: country and check digits moved to the end leave 1 when divided by 97."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    moved = F.concat(F.substring(plain, F.lit(5), F.length(plain)), F.substring(plain, 1, 4))

    def remainder(rest: Column, i: Column) -> Column:
        code = F.ascii(F.substring(moved, i, F.lit(1)))
        return F.when(code >= 65, (rest * 100 + code - 55) % 97).otherwise((rest * 10 + code - 48) % 97)

    total = F.aggregate(F.sequence(F.lit(1), F.length(moved)), F.lit(0), remainder)
    return F.when(F.length(plain).between(15, 34), total == 1).otherwise(False)


def _phone_digits(value: Column) -> Column:
    return F.length(_digits(value)).between(9, 15)


class Rule(NamedTuple):
    """One pattern: a text without ``needs`` cannot match it.

    ``certain`` spans count whatever stands around them. The others start from
    ``score``, and a word that matches ``near`` in the text before adds 0.3.
    """

    kind: str
    needs: str
    pattern: str
    check: Callable[[Column], Column] | None
    certain: bool
    score: float
    near: str


# Starting only where a run of the pattern's characters starts, or where the last
# match ended, finds the same spans and keeps long runs from being read again and
# again; so do the possessive quantifiers.
RULES = (
    Rule("email", "@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", None, True, 1.0, ""),
    Rule("ip", ".", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _ip_parts, True, 1.0, ""),
    Rule("card", "", r"[0-9](?:[ -]?[0-9]){12,}+", _luhn, True, 1.0, ""),
    Rule("phone", "+", r"\+[0-9][ ().0-9-]+[0-9]", _phone_digits, True, 1.0, ""),
    # Numbers that stand side by side run together in the two patterns above; these
    # read one number in its usual grouping.
    Rule(
        "card", "", r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{1,7})(?![0-9])",
        _luhn, False, 0.7, r"card|visa|credit|payment",
    ),
    Rule(
        "phone", "+", r"\+[0-9]{1,3}[ .-]?(?:\([0-9]{1,4}\)[ .-]?)?[0-9]{2,4}(?:[ .-][0-9]{2,4}){1,3}(?![0-9])",
        _phone_digits, False, 0.7, r"phone|tel|call|mobile|fax",
    ),
    # Without a plus sign, only a word nearby tells a phone number from other figures.
    Rule(
        "phone", "", r"(?<![0-9+(.-])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ .-])[0-9]{3,4}[ .-]?[0-9]{3,4}(?![0-9])",
        _phone_digits, False, 0.4, r"phone|tel|call|mobile|fax",
    ),
    Rule(
        "iban", "", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
        _mod_97, False, 0.7, r"iban|account|bank|konto|cuenta|compte",
    ),
)
KINDS = tuple(dict.fromkeys(rule.kind for rule in RULES))


def _located(text: Column, pattern: str) -> Column:
    """Every match with its place: what lies between the matches gives their positions."""
    empty = F.array().cast(SPANS)
    parts = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value")
    )

    def place(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["value"]), F.lit(0))
        before = F.right(part["gap"], F.lit(CONTEXT))
        span = F.struct(start.alias("start"), end.alias("end"), part["value"].alias("value"), before.alias("before"))
        spans = F.when(part["value"].isNull(), state["spans"]).otherwise(F.concat(state["spans"], F.array(span)))
        return F.struct(end.alias("at"), spans.alias("spans"))

    def placed(parts: Column) -> Column:
        start = F.struct(F.lit(0).cast("bigint").alias("at"), empty.alias("spans"))
        chunks = F.transform(
            F.sequence(F.lit(1), F.size(parts), F.lit(TOGETHER)),
            lambda i: F.aggregate(F.slice(parts, i, F.lit(TOGETHER)), start, place),
        )

        def moved(state: Column, chunk: Column) -> Column:
            spans = F.transform(
                chunk["spans"],
                lambda s: F.struct(
                    (s["start"] + state["at"]).alias("start"), (s["end"] + state["at"]).alias("end"), s["value"], s["before"]
                ),
            )
            return F.struct((state["at"] + chunk["at"]).alias("at"), F.concat(state["spans"], F.array(spans)).alias("spans"))

        none = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(f"array<{SPANS}>").alias("spans"))
        return F.aggregate(chunks, none, moved, lambda state: F.flatten(state["spans"]))

    return F.when(F.regexp_like(text, F.lit(pattern)), _bound(parts, placed)).otherwise(empty)


def _found(text: Column, rule: Rule) -> Column:
    spans = _located(text, rule.pattern)
    if rule.needs:
        spans = F.when(F.contains(text, F.lit(rule.needs)), spans).otherwise(F.array().cast(SPANS))
    if rule.check:
        spans = F.filter(spans, lambda span: rule.check(span["value"]))

    def scored(span: Column) -> Column:
        score = F.lit(rule.score)
        if rule.near:
            score = score + F.when(F.regexp_like(F.lower(span["before"]), F.lit(rule.near)), 0.3).otherwise(0.0)
        return F.struct(
            F.lit(rule.kind).alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
            score.alias("score"),
            F.lit(rule.certain).alias("certain"),
        )

    return F.filter(F.transform(spans, scored), lambda span: span["score"] >= LEAST_SCORE)


def personal_spans(text: Column) -> Column:
    """Array of kind, start, end, score and certain, in order of KINDS, then of start.

    Positions count code points and the end is exclusive. A null text counts as
    empty. A place found by two rules of a kind is listed once.
    """
    text = F.coalesce(text, F.lit(""))
    by_kind = []
    for kind in KINDS:
        certain = [_found(text, rule) for rule in RULES if rule.kind == kind and rule.certain]
        others = [_found(text, rule) for rule in RULES if rule.kind == kind and not rule.certain]
        by_kind.append(_merged(certain, others) if others else certain[0])
    return F.concat(*by_kind)


def _merged(certain: list[Column], others: list[Column]) -> Column:
    """The spans of several rules in order of start, without uncertain ones that overlap the one before."""
    fields = ["start", "end", "uncertain", "kind", "score", "certain"]

    def keyed(span: Column) -> Column:
        return F.struct(*((~span["certain"] if f == "uncertain" else span[f]).alias(f) for f in fields))

    def in_order(spans: Column) -> Column:
        def is_new(span: Column, i: Column) -> Column:
            return span["certain"] | (i == 0) | (F.get(spans, i - 1)["end"] <= span["start"])

        shown = F.filter(spans, is_new)
        return F.transform(shown, lambda s: F.struct(*(s[f].alias(f) for f in ["kind", "start", "end", "score", "certain"])))

    return _bound(F.array_sort(F.transform(F.concat(*certain, *others), keyed)), in_order)


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in brackets; overlapping spans become one."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def state_of(at: Column) -> Column:
        return F.struct(at.cast("bigint").alias("at"), F.array().cast("array<string>").alias("parts"))

    def replace(spans: Column) -> Column:
        """Stretches of the text are cut out for TOGETHER spans at once, as finding a place takes time with its distance."""

        def stretch(state: Column, i: Column) -> Column:
            chunk = F.slice(spans, i, F.lit(TOGETHER))
            length = F.array_max(F.transform(chunk, lambda s: s["end"])) - state["at"]

            def cut(part: Column) -> Column:
                def piece(inner: Column, span: Column) -> Column:
                    first = (inner["at"] - state["at"] + 1).cast("int")
                    between = F.substring(part, first, (span["start"] - inner["at"]).cast("int"))
                    new = F.array(F.concat(between, F.lit("["), F.upper(span["kind"]), F.lit("]")))
                    return F.struct(
                        F.greatest(inner["at"], span["end"]).alias("at"),
                        F.when(span["start"] < inner["at"], inner["parts"]).otherwise(F.concat(inner["parts"], new)).alias("parts"),
                    )

                return F.aggregate(chunk, state_of(state["at"]), piece)

            def joined(done: Column) -> Column:
                return F.struct(done["at"], F.concat(state["parts"], F.array(F.array_join(done["parts"], ""))).alias("parts"))

            return _bound(_bound(F.substring(text, (state["at"] + 1).cast("int"), length.cast("int")), cut), joined)

        def finish(state: Column) -> Column:
            return F.concat(F.array_join(state["parts"], ""), F.substring(text, (state["at"] + 1).cast("int"), F.length(text)))

        return F.aggregate(F.sequence(F.lit(1), F.size(spans), F.lit(TOGETHER)), state_of(F.lit(0)), stretch, finish)

    return F.when(F.size(spans) == 0, text).otherwise(_bound(ordered, replace))


def find_personal_data(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Per row of ``docs``: ``doc_id`` and ``spans`` as ``personal_spans`` gives them."""
    return docs.select(F.col(doc_id).alias("doc_id"), personal_spans(F.col(text)).alias("spans"))
