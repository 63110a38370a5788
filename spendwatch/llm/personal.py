"""Personal data in texts, found by weak supervision.

Plain patterns give the sure finds: e-mail and IP addresses, card and phone
numbers. Looser patterns propose more: obfuscated or IPv6 addresses, card
numbers inside longer chains of digits, phone numbers without a country code.
Nobody labels them. Instead three labelers vote on every proposal or abstain:
one by its form, one by lists of known prefixes, domains and ranges, one by the
words before it. Expectation-maximisation over the counts of all votes in the
corpus estimates how reliable each labeler is and how likely each combination
of votes is right. Those probabilities train the final classifier, which sees
a proposal's shape and surroundings too.

Texts are read once, for the proposals; everything later works on those.
"""

from __future__ import annotations

import ipaddress
import re
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

KINDS = ("email", "ip", "card", "phone")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
HIDDEN_DOMAIN = re.compile(r"[(\[{] ?[aA][tT] ?[)\]}] ?[A-Za-z0-9-]++(?:(?:\.| ?[(\[{] ?[dD][oO][tT] ?[)\]}] ?)[A-Za-z0-9-]++)++")
#: Every number pattern below lies within one such stretch.
NUMERIC = re.compile(r"[+(0-9][0-9 ().+/-]{6,}")
IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IPV6 = re.compile(r"(?<![\w:.])[0-9A-Fa-f]{1,4}:[0-9A-Fa-f:]{4,40}(?![\w.])")
LOOSE_CARD = re.compile(r"(?<!\w)(?:[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{2,7}|3[47][0-9]{2}([ -]?)[0-9]{6}\2[0-9]{5})(?!\w)")
LOOSE_PHONE = re.compile(r"(?<![\w.+-])(?:\+|00)?\(?[0-9]{1,4}\)?(?:[ ./-]{1,2}\(?[0-9]{2,4}\)?){2,5}(?![\w-])")

#: Telephone country codes: all of one and two digits, and the beginnings of those of three.
CALLING_CODES = re.compile(r"1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|(?:2[1-69]|3[578]|42|5[09]|6[789]|8[058]|9[679])[0-9]")
#: Leading digits and length of the numbers that card networks issue.
CARD_RANGES = re.compile(r"4(?:[0-9]{15}|[0-9]{18})|5[1-5][0-9]{14}|2[2-7][0-9]{14}|3[47][0-9]{13}|3[0689][0-9]{12}|35[0-9]{14}|6(?:011|5[0-9]{2})[0-9]{12}")
#: Top-level domains of e-mail addresses, besides the two-letter ones of countries.
TOP_DOMAINS = {"com", "org", "net", "edu", "gov", "mil", "int", "info", "biz", "name", "app", "dev"}
#: Words (English, French, German, Spanish) that announce each kind, and words that announce other numbers.
CUES = {
    "email": {"email", "mail", "contact", "write", "courriel", "schreiben", "correo", "kontakt", "contacto"},
    "ip": {"ip", "address", "host", "server", "client", "from", "adresse", "dirección"},
    "card": {"card", "visa", "mastercard", "amex", "credit", "debit", "carte", "karte", "kreditkarte", "tarjeta"},
    "phone": {"phone", "tel", "telephone", "mobile", "call", "fax", "cell", "téléphone", "telefon", "handy", "teléfono", "móvil"},
}
OTHER_CUES = {"version", "release", "isbn", "issn", "order", "invoice", "serial", "section", "figure", "table", "page", "build",
              "reference", "ref", "id", "no", "lines", "commande", "bestellung", "rechnung", "pedido", "factura"}
WORD = re.compile(r"[^\W\d_]+")
BUCKETS = 1 << 14

PROPOSAL = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("sure", pa.bool_()),
                      ("votes", pa.string()), ("features", pa.list_(pa.int32()))])
PROPOSALS = "array<struct<kind string, start int, end int, sure boolean, votes string, features array<int>>>"


def passes_luhn(digits: str) -> bool:
    """Whether a number's last digit is the check digit of the others."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(filter(str.isdigit, text))


def _addresses(text: str, domain: re.Pattern) -> Iterator[tuple[int, int]]:
    """Spans of e-mail addresses: from each domain back over the characters before it, not into the last address."""
    last = 0
    for found in domain.finditer(text):
        start = end = found.start() - (text[found.start()] != "@" and text[last:found.start()].endswith(" "))
        while start > last:
            piece = text[max(last, start - 64):start]
            rest = len(piece.rstrip(LOCAL))
            start -= len(piece) - rest
            if rest:
                break
        if start < end:
            last = found.end()
            yield start, last


def sure_spans(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of what the plain patterns find, in order of start, then kind.

    Matches of one kind do not overlap. IP numbers go up to 255, card numbers have 14 to 19 digits and a right check
    digit, phone numbers have 10 to 15 digits; a match that fails is dropped.
    """
    found = [("email", a, b) for a, b in _addresses(text, DOMAIN)] if "@" in text else []
    for chain in NUMERIC.finditer(text):
        for m in IP.finditer(text, *chain.span()):
            if all(len(part := g.lstrip("0")) < 4 and int(part or 0) < 256 for g in m.groups()):
                found.append(("ip", *m.span()))
        for m in CARD.finditer(text, *chain.span()):
            if 14 <= m.end() - m.start() and 14 <= len(digits := _digits(m[0])) <= 19 and passes_luhn(digits):
                found.append(("card", *m.span()))
        for m in PHONE.finditer(text, *chain.span()):
            if 10 <= len(_digits(m[0])) <= 15:
                found.append(("phone", *m.span()))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def _ipv6(text: str) -> bool:
    try:
        return bool(ipaddress.IPv6Address(text))
    except ValueError:
        return False


def _loose_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """What the looser patterns propose, kind by kind."""
    yield from (("email", a, b) for a, b in _addresses(text, HIDDEN_DOMAIN))
    if text.count(":") > 1:
        yield from (("ip", *m.span()) for m in IPV6.finditer(text) if _ipv6(m[0]))
    chains = [c.span() for c in NUMERIC.finditer(text)]
    yield from (("card", *m.span()) for c in chains for m in LOOSE_CARD.finditer(text, *c))
    yield from (("phone", *m.span()) for c in chains for m in LOOSE_PHONE.finditer(text, *c) if 7 <= len(_digits(m[0])) <= 15)


def _votes(kind: str, span: str, sure: bool, before: list[str]) -> str:
    """One letter from each labeler: ``y`` for personal data, ``n`` for something else, ``-`` for an abstention.

    In order: the form, known prefixes, domains and ranges, and the last words before the span.
    """
    digits = _digits(span)
    if kind == "email":
        form, top = "y", re.split(r"[^A-Za-z0-9]+", span.rstrip(")]} "))[-1].lower()
        known = "y" if top in TOP_DOMAINS or len(top) == 2 and top.isalpha() else "n"
    elif kind == "ip":
        form = "y"
        address = span if ":" in span else ".".join(str(int(p[-3:])) for p in span.split("."))
        known = "y" if ipaddress.ip_address(address).is_global else "n"
    elif kind == "card":
        form = "y" if passes_luhn(digits) else "n"
        known = "y" if CARD_RANGES.fullmatch(digits) else "n"
    else:
        abroad = span.startswith(("+", "00"))
        form = "y" if sure or abroad or "(" in span else "-" if len(digits) >= 9 else "n"
        known = "-" if not abroad else "y" if CALLING_CODES.match(digits.removeprefix("00")) else "n"
    cue = next((("y" if w in CUES[kind] else "n") for w in reversed(before) if w in CUES[kind] or w in OTHER_CUES), "-")
    return form + known + cue


def _features(kind: str, span: str, votes: str, before: list[str], after: list[str]) -> list[int]:
    shape = re.sub(r"[^\W\d_]+", "a", re.sub(r"[0-9]", "0", span))[:40]
    facts = ["", shape, f"votes {votes}", *(f"{i} {v}" for i, v in enumerate(votes)), f"before {before[-1:]}", f"after {after[:1]}"]
    return sorted({zlib.crc32(f"{kind} {fact}".encode()) % BUCKETS for fact in facts})


def propose(text: str) -> list[dict]:
    """All sure spans of a text, and the looser ones that overlap neither them nor each other."""
    spans = [(*s, True) for s in sure_spans(text)]
    taken: list[tuple[int, int]] = []
    for _, a, b, _ in spans:
        if taken and a < taken[-1][1]:
            a, b = taken[-1][0], max(b, taken.pop()[1])
        taken.append((a, b))
    for kind, a, b in _loose_spans(text):
        i = bisect_left(taken, (b,))
        if i == 0 or taken[i - 1][1] <= a:
            spans.append((kind, a, b, False))
            insort(taken, (a, b))
    out = []
    for kind, a, b, sure in sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]))):
        before, after = WORD.findall(text[max(0, a - 40):a].lower()), WORD.findall(text[b:b + 20].lower())
        votes = _votes(kind, text[a:b], sure, before)
        out.append({"kind": kind, "start": a, "end": b, "sure": sure, "votes": votes,
                    "features": _features(kind, text[a:b], votes, before, after)})
    return out


def proposals(text: Column) -> Column:
    """Array of the spans proposed in each whole text, in order of start; null and empty texts have none."""
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([propose(t.as_py() or "") for t in batch], pa.list_(PROPOSAL))

    return arrow_udf(run, PROPOSALS)(text)


def reliabilities(votes: list[str], counts: np.ndarray, steps: int = 200) -> np.ndarray:
    """Probability that a proposal with each combination of votes is right, by expectation-maximisation.

    Labelers are taken to err independently of each other. Each starts out, and is held by ten imagined votes, as
    right three times out of four.
    """
    said = np.array([[[v == c for c in "yn-"] for v in vote] for vote in votes], np.float64).reshape(len(votes), -1, 3)
    for_it, against = said[:, :, 0].sum(axis=1), said[:, :, 1].sum(axis=1)
    right = (for_it + 1) / (for_it + against + 2)
    belief = np.array([[7.5, 2.5, 5], [2.5, 7.5, 5]])
    for _ in range(steps):
        likely = []
        for weight, prior in zip((right, 1 - right), belief):
            seen = np.einsum("p,plv->lv", weight * counts, said) + prior
            share = (weight @ counts + 5) / (counts.sum() + 10)
            likely.append(np.log(share) + np.einsum("plv,lv->p", said, np.log(seen / seen.sum(axis=1, keepdims=True))))
        right = 1 / (1 + np.exp(np.clip(likely[1] - likely[0], -50, 50)))
    return right


@dataclass(frozen=True)
class SpanClassifier:
    """Logistic weights of a proposal's features."""

    weights: np.ndarray

    def accepted(self, spans: Column, threshold: float = 0.9) -> Column:
        """The proposals that count as personal data, each with its ``score``: all sure ones and the others at ``threshold`` or more."""
        weights = F.lit([float(w) for w in self.weights]).cast("array<double>")
        return F.filter(F.transform(spans, lambda s: s.withField("score", self._score(s["features"], weights))),
                        lambda s: s["sure"] | (s["score"] >= threshold))

    @staticmethod
    def _score(features: Column, weights: Column) -> Column:
        total = F.aggregate(features, F.lit(0.0), lambda total, f: total + F.get(weights, f))
        return 1 / (1 + F.exp(-total))


def fit_classifier(features: list[list[int]], right: np.ndarray, steps: int = 300, rate: float = 0.1, decay: float = 1e-4) -> SpanClassifier:
    """Logistic regression on the probability that each proposal is right."""
    sizes = np.array([len(f) for f in features], np.int64)
    flat = np.concatenate([*map(np.asarray, features), np.zeros(0, np.int64)]).astype(np.int64)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    w, moment, spread = np.zeros(BUCKETS), np.zeros(BUCKETS), np.zeros(BUCKETS)
    for step in range(1, steps + 1 if len(sizes) else 1):
        p = 1 / (1 + np.exp(-np.bincount(owner, w[flat], len(sizes))))
        grad = np.bincount(flat, (right - p)[owner], BUCKETS) / len(sizes) - decay * w
        moment, spread = 0.9 * moment + 0.1 * grad, 0.99 * spread + 0.01 * grad**2
        w += rate * (moment / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return SpanClassifier(w)


def train(spans: DataFrame, column: str = "spans", training_spans: int = 20_000) -> SpanClassifier:
    """The classifier of a corpus, from its table of ``proposals``.

    The votes of all proposals are counted; about ``training_spans`` of them, drawn at random, train the classifier.
    Without proposals it accepts sure spans only.
    """
    each = spans.select(F.explode(column).alias("s")).select("s.kind", "s.votes", "s.features")
    counted = each.groupBy("kind", "votes").count().toPandas()
    right = {}
    for kind, own in counted.groupby("kind"):
        right |= {(kind, v): p for v, p in zip(own["votes"], reliabilities(list(own["votes"]), own["count"].to_numpy(np.float64)))}
    share = min(1.0, training_spans / max(1, int(counted["count"].sum())))
    sample = each.where(F.rand(1) < share).limit(2 * training_spans).toPandas()
    if sample.empty:
        return SpanClassifier(np.full(BUCKETS, -1.0))
    return fit_classifier(list(sample["features"]), np.array([right[k] for k in zip(sample["kind"], sample["votes"])]))
