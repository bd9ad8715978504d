"""Personal data in texts: exact patterns, and further spans found by weak supervision.

E-mail addresses, IP addresses, card and phone numbers in their plain forms are
spans by rule.  Looser forms (a spelled-out address, a phone number without
country code, a shorter card number) are candidates.  Three labelers vote on each
candidate: its pattern, a gazetteer of endings and prefixes, and the words before
it.  Expectation-maximisation over the counts of vote patterns estimates how
reliable each labeler is.  A classifier learns from its verdicts what real spans look
like: their digits, separators and first character, and the words on both sides.  So
it also finds spans that no labeler would have voted for.

Everything that touches texts is a DataFrame expression.  The driver sees only counts
by vote pattern and feature, some thousand at most.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import exp, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.columns import array_literal
from ledgerline.llm.expressions import let
from ledgerline.table.storage import ensure_checkpoint_dir

KINDS = ("email", "ip", "card", "phone")

# Possessive repeats and the conditions at the start change no match; they keep long runs of letters or digits linear.
_LOCAL, _LABEL = "[A-Za-z0-9._%+-]", "[A-Za-z0-9-]"
EMAIL = rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@{_LABEL}++(?:\.{_LABEL}++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){15,18}+(?![\x20-]?[0-9])"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

SPELLED_EMAIL = rf"{_LOCAL}{{1,64}}+\x20?[(\[]at[)\]]\x20?{_LABEL}++(?:(?:\.|\x20?[(\[]dot[)\]]\x20?){_LABEL}++)++"
SHORT_CARD = r"3[47][0-9]{2}[\x20-]?[0-9]{6}[\x20-]?[0-9]{5}(?![\x20-]?[0-9])"
LOCAL_PHONE = r"\(?0[0-9]{1,4}\)?[\x20/-][0-9](?:[\x20-]?[0-9]){4,9}+(?![\x20-]?[0-9])"
LONG_IP = r"(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![0-9A-Fa-f:])"
PLAIN = rf"{_LOCAL}{{1,64}}+@{_LABEL}++(?:\.{_LABEL}++)++|[0-9]{{1,3}}(?:\.[0-9]{{1,3}}){{3}}(?![0-9])|[0-9](?:[\x20-]?[0-9]){{15,18}}+(?![\x20-]?[0-9])|\+[0-9][\x20().0-9-]+[0-9]"
CANDIDATE = rf"(?<![A-Za-z0-9._%+-])(?=[A-Za-z0-9(+._%-])(?:{PLAIN}|{SPELLED_EMAIL}|{LONG_IP}|{SHORT_CARD}|{LOCAL_PHONE})"

# Endings of addresses, first digits of cards, dialling codes: what real ones begin or end with.
GAZETTEER = {
    "email": r"(?i)(?:com|org|net|edu|gov|info|io|eu|uk|us|de|at|ch|fr|es|it|nl)$",
    "ip": r"^(?!0|255|127)",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|6)",
    "phone": r"^(?:\+(?:1|3[0-9]|4[0-9]|5[0-9]|6[0-9]|7|8[0-9]|9[0-9])|\(?0[1-9])",
}
# Words that announce such data, in English, German, French and Spanish.
CONTEXT = {
    "email": r"(?i)(?:mail|contact|kontakt|correo|courriel|write to|reach)[^\n]{0,30}$",
    "ip": r"(?i)(?:\bip\b|server|host|address|adresse|login|client)[^\n]{0,30}$",
    "card": r"(?i)(?:card|karte|carte|tarjeta|visa|amex|payment|credit)[^\n]{0,30}$",
    "phone": r"(?i)(?:tel|phone|fon|call|mobil|fax|anruf|appel|llama|contact)[^\n]{0,30}$",
}


def _spans(text: Column, pattern: str) -> Column:
    """All matches from left to right: where each starts and ends, its text, and the text on both sides.

    A match starts where those before it end.  Positions are summed up in blocks, and
    within each block, as adding to an array copies it.
    """
    kind = "array<struct<start:int,end:int,found:string,before:string,after:string>>"
    none = F.array().cast(kind)

    def length(part: Column) -> Column:
        return F.length(part["gap"]) + F.length(part["found"])

    def in_blocks(parts: Column) -> Column:
        side = F.greatest(F.lit(16), F.sqrt(F.size(parts)).cast("int"))
        blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(parts) - 1) / side).cast("int")), lambda k: F.slice(parts, k * side + 1, side))

        def add_block(state: Column, block: Column) -> Column:
            end = state["at"] + F.aggregate(block, F.lit(0), lambda total, x: total + length(x))
            started = F.struct(state["at"].alias("at"), block.alias("parts"))
            return F.struct(end.alias("at"), F.concat(state["blocks"], F.array(started)).alias("blocks"))

        part = "struct<gap:string,found:string,next:string>"
        begun = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<struct<at:int,parts:array<{part}>>>").alias("blocks"))
        return F.aggregate(blocks, begun, add_block, lambda state: state["blocks"])

    def add(state: Column, x: Column) -> Column:
        start = state["at"] + F.length(x["gap"])
        end = start + F.length(x["found"])
        sides = (F.substring(x["gap"], -40, 40).alias("before"), F.substring(x["next"], 1, 20).alias("after"))
        span = F.struct(start.alias("start"), end.alias("end"), x["found"].alias("found"), *sides)
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    def in_block(block: Column) -> Column:
        return F.aggregate(block["parts"], F.struct(block["at"].alias("at"), none.alias("spans")), add, lambda state: state["spans"])

    def placed(found: Column) -> Column:
        def parts(gaps: Column) -> Column:
            pairs = F.zip_with(F.slice(gaps, F.lit(1), F.size(found)), found, lambda gap, x: F.struct(gap.alias("gap"), x.alias("found")))
            following = F.slice(gaps, F.lit(2), F.size(found))
            return F.zip_with(pairs, following, lambda x, then: F.struct(x["gap"].alias("gap"), x["found"].alias("found"), then.alias("next")))

        every = let(F.split(text, pattern, -1), parts)
        return F.when(F.size(found) > 0, F.flatten(F.transform(let(every, in_blocks), in_block))).otherwise(none)

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), placed)


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _luhn(text: Column) -> Column:
    """Whether the digits of a card number have a right checksum."""
    values = F.transform(F.split(F.reverse(_digits(text)), ""), lambda c, k: F.coalesce(c.try_cast("int"), F.lit(0)) * (k % 2 + 1))
    return F.aggregate(values, F.lit(0), lambda total, x: total + F.when(x > 9, x - 9).otherwise(x)) % 10 == 0


def _valid(kind: str, text: Column) -> Column:
    if kind == "ip":
        part = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
        return text.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return F.length(_digits(text)).between(16, 19) & _luhn(text)
    if kind == "phone":
        return F.length(_digits(text)).between(8, 15)
    return F.lit(True)


def _plain_spans(text: Column, kind: str) -> Column:
    pattern, needs = {"email": (EMAIL, "@"), "ip": (IP, "."), "card": (CARD, ""), "phone": (PHONE, "+")}[kind]
    spans = F.filter(_spans(text, pattern), lambda x: _valid(kind, x["found"]))
    number = F.lit(KINDS.index(kind))
    slim = F.transform(spans, lambda x: F.struct(number.alias("kind"), x["start"].alias("start"), x["end"].alias("end")))
    return F.when(F.contains(text, F.lit(needs)), slim).otherwise(F.array().cast("array<struct<kind:int,start:int,end:int>>"))


FEATURE_VALUES = 64


def _features(span: Column, kind: Column, digits: Column) -> Column:
    """What a span looks like, as numbers: feature ``k`` has those from ``k * FEATURE_VALUES`` on."""

    def slot(word: Column) -> Column:
        """0 for no word, otherwise one of 31 slots."""
        return F.when(word == "", 0).otherwise((F.pmod(F.xxhash64(F.lower(word)), F.lit(31)) + 1).cast("int"))

    first = F.substring(span["found"], 1, 1)
    values = [
        kind,
        kind * 16 + F.least(digits, F.lit(15)),
        kind * 8 + F.least(F.length(F.regexp_replace(span["found"], r"[\p{L}0-9]", "")), F.lit(7)),
        F.when(first == "0", 0).when(first.rlike("[0-9]"), 1).when(first.rlike(r"\p{L}"), 2).otherwise(3),
        slot(F.regexp_extract(span["before"], r"(\p{L}+)[^\p{L}0-9]{0,3}$", 1)),
        slot(F.regexp_extract(span["after"], r"^[^\p{L}0-9]{0,3}(\p{L}+)", 1)),
    ]
    return F.array(*[(value + k * FEATURE_VALUES).cast("int") for k, value in enumerate(values)])


def _candidates(text: Column) -> Column:
    """Candidate spans with the votes of the three labelers and their features; ``plain`` marks forms that the rules decide on."""

    def judged(x: Column) -> Column:
        found = x["found"]
        kind = (
            F.when(found.rlike(r"@|[(\[]at[)\]]"), 0)
            .when(found.rlike(r"^(?:[0-9]{1,3}(?:\.[0-9]{1,3}){3}|(?:[0-9A-Fa-f]{1,4}:){7}.*)$"), 1)
            .when(~found.rlike(r"^[+(0]") & (F.length(_digits(found)) >= 15), 2)
            .otherwise(3)
        )

        def by_kind(patterns: dict[str, str], what: Column) -> Column:
            first, *rest = [(kind == k, what.rlike(patterns[name])) for k, name in enumerate(KINDS)]
            vote = F.when(*first)
            for case in rest:
                vote = vote.when(*case)
            return F.coalesce(vote, F.lit(False))

        number = F.length(_digits(found))
        plain = F.when(kind == 0, F.contains(found, F.lit("@"))).when(kind == 1, F.contains(found, F.lit("."))).when(
            kind == 2, number >= 16
        ).otherwise(found.startswith("+"))
        right = F.when(kind == 1, F.contains(found, F.lit(":")) | _valid("ip", found)).when(kind == 2, _luhn(found)).otherwise(
            (kind == 0) | number.between(8, 15)
        )
        return F.struct(
            kind.alias("kind"), x["start"].alias("start"), x["end"].alias("end"), plain.alias("plain"),
            right.alias("pattern"), by_kind(GAZETTEER, found).alias("gazetteer"), by_kind(CONTEXT, x["before"]).alias("context"),
            _features(x, kind, number).alias("features"),
        )

    some = text.rlike(r"[0-9@]|[(\[]at[)\]]")
    none = "array<struct<kind:int,start:int,end:int,plain:boolean,pattern:boolean,gazetteer:boolean,context:boolean,features:array<int>>>"
    return F.when(some, F.transform(_spans(text, CANDIDATE), judged)).otherwise(F.array().cast(none))


LABELERS = ("pattern", "gazetteer", "context")
Votes = tuple[int, int, int, int]


def posteriors(counts: dict[Votes, int], rounds: int = 50) -> dict[Votes, float]:
    """How likely a span with given kind and votes is personal data, by expectation-maximisation.

    Labelers are taken to err independently, each at rates of its own; kinds
    differ in how many candidates are real.  Counts of one keep rates off 0 and 1.
    """
    real = {v: sum(v[1:]) / len(LABELERS) for v in counts}
    for _ in range(rounds):
        mass = [sum(n * real[v] for v, n in counts.items()), sum(n * (1 - real[v]) for v, n in counts.items())]
        rates = [
            [(sum(n * w for v, n in counts.items() if v[1 + k] for w in [real[v] if side == 0 else 1 - real[v]]) + 1) / (mass[side] + 2) for k in range(3)]
            for side in (0, 1)
        ]
        share = {
            kind: (sum(n * real[v] for v, n in counts.items() if v[0] == kind) + 1) / (sum(n for v, n in counts.items() if v[0] == kind) + 2)
            for kind in {v[0] for v in counts}
        }
        for v in counts:
            odds = log(share[v[0]] / (1 - share[v[0]]))
            odds += sum(log(a / b) if vote else log((1 - a) / (1 - b)) for vote, a, b in zip(v[1:], *rates, strict=True))
            real[v] = 1 / (1 + exp(-odds))
    return real


@dataclass
class SpanClassifier:
    """Log-odds of a real span, and what each feature adds to them."""

    prior: float
    weights: list[float]

    @classmethod
    def fit(cls, seen: dict[tuple[int, Votes], int], real: dict[Votes, float]) -> SpanClassifier:
        """``seen`` counts the spans by feature and votes, and ``real`` says how likely votes are right."""
        sides: dict[int, list[float]] = {}
        for (feature, votes), n in seen.items():
            counts = sides.setdefault(feature, [1.0, 1.0])
            counts[0] += n * real[votes]
            counts[1] += n * (1 - real[votes])
        # Every span has one value of the first feature, its kind.
        whole = [2 + sum(sides[k][side] - 1 for k in sides if k < FEATURE_VALUES) for side in (0, 1)]
        prior, weights = log(whole[0] / whole[1]), [0.0] * (6 * FEATURE_VALUES)
        for feature, (right, wrong) in sides.items():
            weights[feature] = log(right / wrong) - prior
        return cls(prior, weights)

    def accepts(self, span: Column) -> Column:
        weights = array_literal(self.weights, "array<double>")
        return F.aggregate(span["features"], F.lit(self.prior), lambda odds, x: odds + F.get(weights, x)) > 0


def found_in(documents: DataFrame) -> DataFrame:
    """``(doc_id, plain, added)`` for each row of ``documents``: spans by rule, and those the classifier adds.

    Both are arrays of ``(kind, start, end)``, ordered so; ``kind`` is the place
    in ``KINDS``, positions count characters from 0, ends are exclusive.  Spans of
    different kinds may overlap.  Null and empty texts have none.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    text = F.coalesce("text", F.lit(""))
    plain = F.concat(*[_plain_spans(text, kind) for kind in KINDS])
    known = documents.select("doc_id", plain.alias("plain"), _candidates(text).alias("candidates")).checkpoint()
    spans = known.select(F.inline("candidates")).select("kind", *LABELERS, F.explode("features").alias("feature"))
    seen = {(r["feature"], (r["kind"], *(int(r[x]) for x in LABELERS))): r["count"] for r in spans.groupBy("feature", "kind", *LABELERS).count().collect()}
    counts = {votes: n for (feature, votes), n in seen.items() if feature < FEATURE_VALUES}
    classifier = SpanClassifier.fit(seen, posteriors(counts))
    more = F.filter("candidates", lambda x: ~x["plain"] & classifier.accepts(x))
    slim = F.transform(more, lambda x: F.struct(x["kind"].alias("kind"), x["start"].alias("start"), x["end"].alias("end")))
    return known.select("doc_id", "plain", F.array_sort(slim).alias("added"))


def as_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.element_at(names, x["kind"] + 1), x["start"], x["end"])), ",")
