"""Personal data in texts: fixed formats, and further spans that a weakly supervised classifier accepts.

Addresses, card numbers and phone numbers have formats that decide by themselves.
For credentials and names no single rule does, and there are no labelled spans to
learn from. Instead several labelers look at each candidate: its shape (regex), lists
of known names and key prefixes (gazetteer), and the words around it (context). Each
votes for, against or not at all. Expectation-maximisation over the counts of equal
votes estimates how reliable each labeler is, and so how likely each candidate is
private; a naive Bayes classifier over the features of a span is then trained on
those probabilities and decides. Each kind has labelers and a classifier of its own.

All work on texts is done by SQL expressions. Only counts of equal votes and features
reach the driver, at most one for each of their combinations, whatever the input.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds with a fixed format, in the order in which spans with the same start are listed.
FORMATS = ("email", "ip", "card", "phone")
#: Kinds that the classifier decides.
LEARNED = ("secret", "person")

# Each pattern finds the leftmost, longest runs in linear time and without nested repetition, so that long
# texts can't exhaust the stack of Java's regex engine. A possessive quantifier (++) never backtracks; "\G"
# is the end of the previous match.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++\.[A-Za-z0-9-]"
    r"[A-Za-z0-9.-]*?(?![A-Za-z0-9-]|\.[A-Za-z0-9-])",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?=[0-9 -]{12})[0-9][0-9 -]*?(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    "secret": r"(?<![A-Za-z0-9_@.-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[A-Za-z0-9_-]{16,}+(?![@.])",
    "person": r"(?<!\p{L})\p{Lu}\p{Ll}++ \p{Lu}\p{Ll}++(?!\p{L})",
}
#: A match needs one of these characters, so texts without them are not searched.
NEEDED = {"email": "@", "phone": "+"}

#: Prefixes of keys that well-known services issue.
KEY_PREFIXES = ("AKIA", "ASIA", "ghp_", "gho_", "github_pat_", "sk-", "sk_live_", "xoxb-", "xoxp-", "AIza", "glpat-")
#: Given names common in English, French, German and Spanish.
GIVEN_NAMES = (
    "Alice", "Ana", "Anna", "Antonio", "Carlos", "Carmen", "Charles", "Claire", "David", "Elizabeth", "Emma", "Hans",
    "Isabel", "James", "Jean", "John", "José", "Juan", "Julia", "Karl", "Klaus", "Laura", "Louis", "Lucía", "Maria",
    "María", "Marie", "Mary", "Michael", "Miguel", "Paul", "Peter", "Pierre", "Robert", "Sarah", "Sophie", "Thomas",
    "William",
)
SECRET_CUES = r"(?i)(?:password|passwd|pwd|passwort|contraseña|secret|token|api.?key|access.?key)\W{0,4}$"
DIGEST_CUES = r"(?i)(?:sha-?[0-9]*|md5|commit|checksum|digest|etag|uuid|isbn|doi)\W{0,4}$"
PERSON_CUES = (
    r"(?:\b(?:Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Sr|Sra|Señor|Señora|Monsieur|Madame|Mme)\.?"
    r"|(?i:\b(?:name|contact|signed|regards|attn|author))\W{0,3}) ?$"
)
SENTENCE_START = r"(?:^|[.!?:|]\s*|\n)$"

_MARK, _OTHER = "\x01", "\x02"
_SPAN = "struct<start: int, `end`: int, value: string, before: string>"
#: Items of a long array that are worked through at once; even, as every second part of a marked text is a match.
RUN = 256


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _runs(items: Column) -> Column:
    """The array cut into runs of ``RUN`` items, so that arrays and strings that grow item by item stay short."""

    def cut(items: Column) -> Column:
        last = F.greatest(F.floor((F.size(items) - 1) / RUN), F.lit(0)).cast("int")
        return F.transform(F.sequence(F.lit(0), last), lambda n: F.slice(items, n * RUN + 1, F.lit(RUN)))

    return _once(items, cut)


def _before(items: Column, add: Callable[[Column, Column], Column]) -> Column:
    """For each item, the number that ``add`` makes of 0 and all items before it."""
    start = F.struct(F.lit(0).alias("now"), F.array().cast("array<int>").alias("seen"))

    def step(done: Column, item: Column) -> Column:
        seen = F.concat(done["seen"], F.array(done["now"]))
        return F.struct(add(done["now"], item).alias("now"), seen.alias("seen"))

    return F.aggregate(items, start, step, lambda done: done["seen"])


def _found(text: str, kind: str) -> Column:
    """All matches of a kind in a column of texts: start and end in code points, the match, and what stands before it."""
    marked = F.regexp_replace(F.translate(text, _MARK, _OTHER), PATTERNS[kind], f"{_MARK}$0{_MARK}")
    none = F.array().cast(f"array<{_SPAN}>")

    # Every second part between marks is a match.
    def step(seen: Column, part: Column) -> Column:
        end = seen["at"] + F.char_length(part)
        span = F.struct(seen["at"].alias("start"), end.alias("end"), part.alias("value"), seen["before"].alias("before"))
        return F.struct(
            end.alias("at"),
            (~seen["inside"]).alias("inside"),
            F.right(part, F.lit(24)).alias("before"),
            F.when(seen["inside"], F.concat(seen["spans"], F.array(span))).otherwise(seen["spans"]).alias("spans"),
        )

    start = F.struct(
        F.lit(0).alias("at"), F.lit(False).alias("inside"), F.lit("").alias("before"), none.alias("spans")
    )

    def moved(run: Column, by: Column) -> Column:
        shift = lambda s: s.withField("start", s["start"] + by).withField("end", s["end"] + by)
        return F.transform(run["spans"], shift)

    runs = F.transform(_runs(F.split(marked, _MARK, -1)), lambda parts: F.aggregate(parts, start, step))
    spans = _once(runs, lambda runs: F.flatten(F.zip_with(runs, _before(runs, lambda n, run: n + run["at"]), moved)))
    return F.when(F.instr(text, NEEDED[kind]) > 0, spans).otherwise(none) if kind in NEEDED else spans


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the check digit is right: from the right, every second digit counts double, less 9 above 9."""

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, -i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(1), F.char_length(digits)), F.lit(0), add) % 10 == 0


def _valid(kind: str, span: Column) -> Column:
    value = span["value"]
    if kind == "ip":
        return value.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(?:\.|$)){4}$")
    if kind == "card":
        return F.char_length(_digits(value)).between(12, 19) & _luhn(_digits(value))
    if kind == "phone":
        return F.char_length(_digits(value)).between(9, 15)
    return F.lit(True)


def _vote(yes: Column, no: Column | None = None) -> Column:
    vote = F.when(yes, 1)
    return (vote if no is None else vote.when(no, -1)).otherwise(0)


def _evidence(kind: str, span: Column) -> list[Column]:
    """Votes of the labelers, then other features of a candidate; all have a few values only."""
    value, before = span["value"], span["before"]
    if kind == "secret":
        mixed = value.rlike("[0-9].*[A-Za-z].*[0-9].*[A-Za-z]")
        votes = [
            _vote(mixed & ~value.rlike("[-_].*[-_].*[-_]"), ~mixed),
            _vote(value.rlike("^(?:" + "|".join(KEY_PREFIXES) + ")")),
            _vote(before.rlike(SECRET_CUES), before.rlike(DIGEST_CUES)),
            _vote(before.rlike("[=:]\\s?[\"']?$"), before.rlike("[/#?&]$")),
        ]
    else:
        votes = [
            _vote(F.lit(False), before.rlike(SENTENCE_START)),
            _vote(F.substring_index(value, " ", 1).isin(*GIVEN_NAMES)),
            _vote(before.rlike(PERSON_CUES)),
            _vote(F.lit(False), F.char_length(value) > 30),
        ]
    long = F.least(F.floor(F.char_length(value) / 8), F.lit(6)).cast("int")
    return [*votes, long, value.rlike("[A-Z]").cast("int"), before.rlike("\\s$").cast("int")]


VOTERS = 4


@dataclass(frozen=True)
class SpanClassifier:
    """Log odds that a candidate is private: ``prior`` plus those of each piece of evidence."""

    prior: float
    odds: list[dict[int, float]]
    reliabilities: list[dict[int, float]]

    def accepts(self, evidence: list[Column]) -> Column:
        total = F.lit(self.prior)
        for values, column in zip(self.odds, evidence, strict=True):
            for value, weight in values.items():
                total = total + F.when(column == value, weight).otherwise(0.0)
        return total > 0


def _log_odds(cells: list[tuple[tuple[int, ...], float]], private: list[float], at: int) -> dict[int, float]:
    """For each value of one piece of evidence: log of its share among private candidates over that among others."""
    sums: dict[int, list[float]] = {}
    for (values, n), p in zip(cells, private, strict=True):
        own = sums.setdefault(values[at], [0.5, 0.5])
        own[0] += n * p
        own[1] += n * (1 - p)
    yes, no = (sum(s[i] for s in sums.values()) for i in range(2))
    return {value: math.log(s[0] / yes) - math.log(s[1] / no) for value, s in sums.items()}


def fit(cells: list[tuple[tuple[int, ...], float]], rounds: int = 50) -> SpanClassifier | None:
    """A classifier from the numbers of candidates with equal evidence; None if no labeler votes for any."""
    if not any(1 in values[:VOTERS] for values, _ in cells):
        return None
    sigmoid = lambda x: 1 / (1 + math.exp(-max(-30.0, min(30.0, x))))
    total = sum(n for _, n in cells)
    private = [sigmoid(2 * sum(values[:VOTERS]) - 1) for values, _ in cells]
    for _ in range(rounds):
        share = (sum(n * p for (_, n), p in zip(cells, private, strict=True)) + 0.5) / (total + 1)
        prior = math.log(share / (1 - share))
        voters = [_log_odds(cells, private, i) for i in range(VOTERS)]
        private = [sigmoid(prior + sum(v[x] for v, x in zip(voters, values, strict=False))) for values, _ in cells]
    return SpanClassifier(prior, [_log_odds(cells, private, i) for i in range(len(cells[0][0]))], voters)


def train(docs: DataFrame, *, text: str = "text") -> dict[str, SpanClassifier]:
    """Fit a classifier for each kind of further spans on all its candidates in ``docs``; see ``fit``."""
    texts = docs.select(F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))

    def evidence_of(kind: str) -> Column:
        return F.transform(
            _found("text", kind), lambda span: F.struct(F.lit(kind).alias("kind"), F.array(*_evidence(kind, span)).alias("values"))
        )

    found = texts.select(F.explode(F.concat(*map(evidence_of, LEARNED))).alias("evidence"))
    counts = sorted((r[0], tuple(r[1]), float(r[2])) for r in found.groupBy("evidence.kind", "evidence.values").count().collect())
    fitted = {kind: fit([(values, n) for own, values, n in counts if own == kind]) for kind in LEARNED}
    return {kind: classifier for kind, classifier in fitted.items() if classifier}


def _unused(name: str, docs: DataFrame) -> str:
    """``name``, made longer until no column of ``docs`` has it."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def personal_data(docs: DataFrame, *, text: str = "text", spans: str = "spans") -> DataFrame:
    """``docs`` with a column of the personal data in each text, which replaces one of that name.

    The column is an array of ``kind``, ``start`` and ``end`` in code points (end exclusive), by start, then
    in the order of ``FORMATS`` and ``LEARNED``. Kinds with a fixed format may overlap each other; learned
    spans overlap none of them. A null or empty text has none.
    """
    classifiers = train(docs, text=text)
    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    searched, given = _unused("text_searched", docs), _unused("spans_fixed", docs)
    order = {kind: n for n, kind in enumerate((*FORMATS, *LEARNED))}

    def listed(kind: str, found: Column) -> Column:
        return F.transform(
            found, lambda s: F.struct(s["start"].alias("start"), F.lit(order[kind]).alias("kind"), s["end"].alias("end"))
        )

    def fixed(kind: str) -> Column:
        return listed(kind, F.filter(_found(searched, kind), lambda s: _valid(kind, s)))

    def learned(kind: str) -> Column:
        overlap = lambda a, b: (a["start"] < b["end"]) & (b["start"] < a["end"])
        # Whole runs of fixed spans that lie elsewhere are passed over at once.
        bounds = lambda run: F.struct(
            F.array_min(run["start"]).alias("start"), F.array_max(run["end"]).alias("end"), run.alias("spans")
        )

        def apart(runs: Column, s: Column) -> Column:
            return ~F.exists(runs, lambda run: overlap(run, s) & F.exists(run["spans"], lambda f: overlap(f, s)))

        accepted = F.filter(_found(searched, kind), lambda s: classifiers[kind].accepts(_evidence(kind, s)))
        fixed_runs = F.transform(_runs(F.col(given)), bounds)
        return listed(kind, _once(fixed_runs, lambda runs: F.filter(accepted, lambda s: apart(runs, s))))

    named = docs.withColumn(searched, body).withColumn(given, F.array_sort(F.concat(*map(fixed, FORMATS))))
    every = F.concat(given, *map(learned, classifiers))
    names = F.array(*map(F.lit, order))
    tidy = F.transform(
        F.array_sort(every),
        lambda s: F.struct(names[s["kind"]].alias("kind"), s["start"].alias("start"), s["end"].alias("end")),
    )
    return named.withColumn(spans, tidy).drop(searched, given)


def redacted(text: str, spans: str) -> Column:
    """The text with each span replaced by its kind in angle brackets; of overlapping spans the first names all."""
    body = F.col(text)

    def written(run: Column, start: Column) -> Column:
        """The text from the end of all earlier runs of spans to the end of this one."""

        def write(part: Column) -> Column:
            def step(done: Column, span: Column) -> Column:
                gap = F.substring(part, done["at"] - start + 1, span["start"] - done["at"])
                return F.struct(
                    F.greatest(done["at"], span["end"]).alias("at"),
                    F.when(span["start"] < done["at"], done["out"])
                    .otherwise(F.concat(done["out"], gap, F.lit("<"), span["kind"], F.lit(">")))
                    .alias("out"),
                )

            return F.aggregate(run, F.struct(start.alias("at"), F.lit("").alias("out")), step, lambda done: done["out"])

        return _once(F.substring(body, start + 1, F.greatest(F.array_max(run["end"]) - start, F.lit(0))), write)

    def whole(runs: Column) -> Column:
        starts = _before(runs, lambda at, run: F.greatest(at, F.array_max(run["end"])))
        rest = F.substring(body, F.array_max(F.col(spans)["end"]) + 1, F.char_length(body))
        return F.concat(F.array_join(F.zip_with(runs, starts, written), ""), rest)

    return F.when(F.size(spans) > 0, _once(_runs(F.col(spans)), whole)).otherwise(body)


def without_personal_data(docs: DataFrame, *, text: str = "text") -> DataFrame:
    """``docs`` with personal data in the texts replaced by its kind; other columns and their order are unchanged."""
    spans = _unused("spans_found", docs)
    found = personal_data(docs, text=text, spans=spans)
    return found.withColumn(text, redacted(text, spans)).select(*(F.col(f"`{c}`") for c in docs.columns))
