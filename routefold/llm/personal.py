"""Personal data in texts: e-mail and IP addresses, payment cards and phone numbers.

Strict patterns find the certain spans. Looser patterns propose more (numbers without a country code,
addresses written with "(at)"), and weak labelers vote on every proposal: the pattern itself, small
gazetteers and words just before the span. Expectation-maximisation over the counts of vote patterns
estimates how reliable each labeler is, and the posterior it gives trains a logistic span classifier,
which decides on the proposals. Strict spans always stay.

Everything that touches texts is DataFrame expressions; the driver only sees the table of vote
patterns, which has at most 4 kinds x 2^4 votes rows. Positions count code points. A null text is empty.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routefold.session import materialize

KINDS = ("email", "ip", "card", "phone")
_LOCAL = "A-Za-z0-9._%+-"
#: Possessive forms of the patterns: same matches, but no backtracking over long runs.
_STRICT = {
    "email": rf"(?:(?<![{_LOCAL}])|\G)[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_NEEDS = {"email": "@", "ip": ".", "phone": "+"}
_LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++ ?[\[(]at[\])] ?[A-Za-z0-9-]++(?:(?:\.| ?[\[(]dot[\])] ?)[A-Za-z0-9-]++)++",
    "phone": r"(?<![0-9+().-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
}
_KNOWN = {  # gazetteers: top-level domains, public networks, card issuers, area codes in use
    "email": r"(?i)(com|org|net|edu|gov|io|info|de|fr|es|uk|eu|us|ca|au|jp|cn|in|br)$",
    "ip": r"^(?!0|10\.|127\.|22[4-9]|2[3-5][0-9]|192\.168\.)",
    "card": r"^(4|5[1-5]|2[2-7]|3[47]|6)",
    "phone": r"^\+|^\(?[2-9]",
}
_CUES = {
    "email": r"(?i)mail|contact|write|courri|correo|kontakt",
    "ip": r"(?i)\bip\b|host|server|address|login",
    "card": r"(?i)card|visa|master|credit|karte|carte|tarjeta",
    "phone": r"(?i)phone|call|tel|fax|mobile|whatsapp|ruf|appel|llam",
}
CONTEXT_CHARS = 32
_SPANS = "array<struct<start:int,end:int,text:string>>"


def _valid(kind: str, text: Column) -> Column:
    digits = F.regexp_replace(text, "[^0-9]", "")
    part = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    return {"email": F.lit(True), "ip": text.rlike(rf"^{part}(?:\.{part}){{3}}$"),
            "card": F.length(digits).between(13, 19) & F.call_function("luhn_check", digits),
            "phone": F.length(digits).between(9, 15)}[kind]


def _located(text: Column, found: Column, pattern: str) -> Column:
    """Start and end of each match: the text between matches tells how far apart they are."""
    both = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("hit"))

    def step(done: Column, x: Column) -> Column:
        start = done.at + F.length(x.gap)
        end = start + F.coalesce(F.length(x.hit), F.lit(0))
        span = F.array(F.struct(start.alias("start"), end.alias("end"), x.hit.alias("text")))
        return F.struct(end.alias("at"), F.when(x.hit.isNull(), done.out).otherwise(F.concat(done.out, span)).alias("out"))

    first = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("out"))
    return F.when(F.size(found) > 0, F.aggregate(both, first, step, lambda a: a.out)).otherwise(F.array().cast(_SPANS))


def _votes(kind: str, strict: bool, body: Column, span: Column) -> list[Column]:
    """What each labeler says of a span: strict pattern, gazetteer, context before it, usual length."""
    start = F.greatest(span.start - CONTEXT_CHARS, F.lit(0))
    before = F.substring(body, start + 1, span.start - start)
    usual = {"email": (8, 60), "ip": (7, 15), "card": (13, 23), "phone": (10, 20)}[kind]
    return [F.lit(strict), span.text.rlike(_KNOWN[kind]), before.rlike(_CUES[kind]), F.length(span.text).between(*usual)]


def propose(docs: DataFrame) -> DataFrame:
    """``docs`` with ``strict`` and ``loose``: arrays per kind of (start, end, votes), in text order.

    Loose spans never overlap strict ones. Input columns with those names are replaced.
    """
    body = F.coalesce(F.col("row.text"), F.lit(""))
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    names = [("strict", k, p) for k, p in _STRICT.items()] + [("loose", k, p) for k, p in _LOOSE.items()]
    found = {}
    for way, kind, pattern in names:
        hits = F.regexp_extract_all(body, F.lit(pattern), F.lit(0))
        need = _NEEDS.get(kind) if way == "strict" else None
        found[f"{way}_{kind}"] = F.when(body.contains(need), hits).otherwise(F.array().cast("array<string>")) if need else hits
    rows = rows.withColumns(found)
    rows = rows.withColumns({f"{w}_{k}": F.filter(_located(body, F.col(f"{w}_{k}"), p), lambda s: _valid(k, s.text))
                             for w, k, p in names})
    certain = F.concat(*[F.col(f"strict_{k}") for k in KINDS])

    def voted(way: str, kind: str) -> Column:
        spans = F.col(f"{way}_{kind}") if way == "strict" or kind in _LOOSE else F.array().cast(_SPANS)
        if way == "loose":
            spans = F.filter(spans, lambda s: ~F.exists(certain, lambda c: (c.start < s.end) & (s.start < c.end)))
        return F.transform(spans, lambda s: F.struct(
            s.start.alias("start"), s.end.alias("end"), F.array(*_votes(kind, way == "strict", body, s)).alias("votes")))

    out = {w: F.struct(*[voted(w, k).alias(k) for k in KINDS]) for w in ("strict", "loose")}
    return rows.select("row.*", *[c.alias(w) for w, c in out.items()]) if not {"strict", "loose"} & set(docs.columns) else \
        rows.select(*[F.col(f"row.`{c}`") for c in docs.columns if c not in out], *[c.alias(w) for w, c in out.items()])


def estimate_reliability(counts: dict[tuple[bool, ...], int], rounds: int = 50) -> dict[tuple[bool, ...], float]:
    """Posterior chance that a span with each vote pattern is real, by expectation-maximisation.

    Labelers are taken as independent given the truth. Majority voting is the first guess.
    """
    real = {v: (sum(v) + 0.5) / (len(v) + 1) for v in counts}
    for _ in range(rounds):
        yes = sum(n * real[v] for v, n in counts.items())
        no = sum(n * (1 - real[v]) for v, n in counts.items())
        width = len(next(iter(counts), ()))
        hit = [(sum(n * real[v] for v, n in counts.items() if v[i]) + 1) / (yes + 2) for i in range(width)]
        false = [(sum(n * (1 - real[v]) for v, n in counts.items() if v[i]) + 1) / (no + 2) for i in range(width)]
        odds = {v: math.log((yes + 1) / (no + 1)) + sum(math.log(h / f) if x else math.log((1 - h) / (1 - f))
                                                         for x, h, f in zip(v, hit, false)) for v in counts}
        real = {v: 1 / (1 + math.exp(-max(-30.0, min(30.0, o)))) for v, o in odds.items()}
    return real


def train_classifier(counts: dict[tuple[bool, ...], int], real: dict[tuple[bool, ...], float],
                     rounds: int = 500) -> list[float]:
    """Logistic weights (bias first) of the votes, fitted to the posteriors as soft labels."""
    width = len(next(iter(counts), ()))
    weights, total = [0.0] * (width + 1), sum(counts.values()) or 1
    for _ in range(rounds):
        slope = [0.001 * w for w in weights]
        for v, n in counts.items():
            x = (1, *v)
            miss = 1 / (1 + math.exp(-sum(a * b for a, b in zip(weights, x)))) - real[v]
            slope = [s + n / total * miss * b for s, b in zip(slope, x)]
        weights = [w - 2 * s for w, s in zip(weights, slope)]
    return weights


def decide(proposals: DataFrame, least: float = 0.9) -> DataFrame:
    """Replace ``loose`` by the proposals that the trained classifier holds real with chance ``least``.

    ``proposals`` is read twice, so it should be a written table.
    """
    spans = F.concat(*[F.transform(F.col(f"{w}.{k}"), lambda s: F.struct(F.lit(k).alias("kind"), s.votes.alias("votes")))
                       for w in ("strict", "loose") for k in KINDS])
    table: dict[str, dict[tuple[bool, ...], int]] = {k: {} for k in KINDS}
    for r in proposals.select(F.explode(spans).alias("s")).groupBy("s.kind", "s.votes").count().collect():
        table[r["kind"]][tuple(r["votes"])] = r["count"]

    def accepted(kind: str) -> Column:
        if not any(not v[0] for v in table[kind]):
            return F.col(f"loose.{kind}")  # nothing was proposed
        weights = train_classifier(table[kind], estimate_reliability(table[kind]))
        rule: Callable[[Column], Column] = lambda s: sum(
            (F.when(s.votes[i], w).otherwise(0.0) for i, w in enumerate(weights[1:])), F.lit(weights[0])) >= math.log(least / (1 - least))
        return F.filter(F.col(f"loose.{kind}"), rule)

    return proposals.withColumn("loose", F.struct(*[accepted(k).alias(k) for k in KINDS]))


def _all_spans(kind: str) -> Column:
    return F.array_sort(F.concat(F.col(f"strict.{kind}"), F.col(f"loose.{kind}")))


def report(docs: DataFrame) -> DataFrame:
    """doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans of every row of ``docs`` (doc_id, text).

    ``spans`` lists kind:start:end by kind, then start; base_sha256 digests that list of the strict
    spans, and the counts are theirs.
    """
    found = decide(materialize(propose(docs.select("doc_id", "text")).drop("text"), "personal"))
    listed = lambda get: F.concat_ws(",", *[F.transform(get(k), lambda s: F.concat_ws(":", F.lit(k), s.start, s.end)) for k in KINDS])
    return found.select("doc_id", *[F.size(f"strict.{k}").cast("long").alias(f"n_{k}") for k in KINDS],
                        F.sha2(listed(lambda k: F.col(f"strict.{k}")), 256).alias("base_sha256"),
                        listed(_all_spans).alias("spans"))


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with every span in ``text`` replaced by its kind in brackets, such as [email].

    Where spans overlap, the one that starts first is named and all of them go. ``n_chars``, if there
    is such a column, follows the new text; null texts stay null.
    """
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text")  # its columns may have any names
    found = decide(materialize(propose(rows), "personal"))
    spans = F.array_sort(F.concat(*[F.transform(_all_spans(k), lambda s: F.struct(
        s.start.alias("start"), s.end.alias("end"), F.lit(k).alias("kind"))) for k in KINDS]))

    def step(done: Column, s: Column) -> Column:
        name = F.concat(F.substring("text", done.at + 1, s.start - done.at), F.lit("["), s.kind, F.lit("]"))
        return F.struct(F.greatest(done.at, s.end).alias("at"),
                        F.when(s.start >= done.at, F.concat(done.out, F.array(name))).otherwise(done.out).alias("out"))

    first = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
    whole = F.aggregate(spans, first, step, lambda a: F.concat(
        F.array_join(a.out, ""), F.substring("text", a.at + 1, F.length("text"))))
    text = F.when(F.size(spans) > 0, whole).otherwise(F.col("text"))
    out = found.select(F.col("row").withField("text", text).alias("row")).select("row.*")
    return out.withColumn("n_chars", F.coalesce(F.length("text"), F.lit(0)).cast("long")) if "n_chars" in docs.columns else out
