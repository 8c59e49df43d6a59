"""Find personal data: strict patterns, and spans that a weakly supervised classifier adds.

Strict matches are always reported.  Looser candidates (numbers that fail a check, local
phone formats, written-out mail addresses, capitalised words) are voted on by labelers that
look at patterns, a gazetteer of names and places, and context, none of which is right by
itself.  Expectation-maximisation over the votes of all candidates of the corpus estimates
how reliable each labeler is, and the resulting soft labels train a logistic classifier on
the shape and context of a span.  Numbers and addresses have one such model, names and
places another.  Both see counts per combination of votes and features, which are few
however large the corpus is.  Every step takes time in proportion to a text's length.
"""

from __future__ import annotations

import re
import string
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StringType, StructField, StructType

KINDS = ("email", "ip", "card", "phone")
NAMED = ("name", "place")
ORDER = {kind: place for place, kind in enumerate(KINDS + NAMED)}
PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    "ip": re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),  # a match always begins a run of digits
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
#: Other ways to write the same, and numbers that a strict match runs together with the next.
LOOSE = {
    "email": re.compile(r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]+ ?[\[(]at[\])] ?[A-Za-z0-9-]+(?: ?(?:\.|[\[(]dot[\])]) ?[A-Za-z0-9-]+)+"),
    "card": re.compile(r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3})(?![0-9])"),
    "phone": re.compile(r"(?<![0-9+])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])"),
}
USUAL_FORM = {
    "email": PATTERNS["email"],
    "ip": re.compile(r"[0-9]{1,3}(\.[0-9]{1,3}){3}"),
    "card": LOOSE["card"],
    "phone": re.compile(r"\+[0-9]{1,3}[ .-]?[0-9() .-]{6,16}|\([0-9]{2,4}\)[0-9 .-]{6,10}"),
}
#: Words shortly before a span that speak for its kind, and words that speak against all kinds.
HINTS = {
    "email": ("mail", "contact", "write", "correo", "schreib", "écri"),
    "ip": ("ip", "host", "server", "address", "client"),
    "card": ("card", "visa", "mastercard", "credit", "karte", "carte", "tarjeta"),
    "phone": ("phone", "call", "tel", "mobile", "fax", "whatsapp", "anruf", "appel", "llam"),
    "name": ("name", "mr ", "mr.", "mrs", "dear", "regards", "signed", "herr ", "frau ", "madame", "monsieur", "señor"),
    "place": ("live", "living", "born in", "address", "resident", "home", "wohn", "habite", "vive en"),
}
#: Words right after a name or place that speak for a person.
HINTS_AFTER = {"called", "said", "says", "wrote", "lives", "works", "lived", "worked", "asked"}
AGAINST = ("version", "isbn", "order", "invoice", "page", "build", "release", "serial", "figure")
#: Words in or after a capitalised run that make it an organisation, a title or a street.
NO_PERSON = {"License", "Licence", "University", "Inc", "Ltd", "GmbH", "Company", "Foundation", "Street", "Road", "Day", "Award"}
#: Common given names, in English, German, French, Spanish and Indian use.
GIVEN_NAMES = frozenset("""
    James John Robert Michael William David Richard Thomas Daniel Matthew Mary Patricia Jennifer Linda Elizabeth Susan
    Sarah Karen Emma Olivia Hans Peter Klaus Wolfgang Stefan Andreas Anna Ursula Monika Petra Sabine Heike Jean Pierre
    Michel Philippe Nicolas Marie Nathalie Isabelle Sophie Camille José Antonio Manuel Francisco Juan Carlos María Carmen
    Ana Isabel Laura Lucía Amit Rahul Rajesh Sanjay Vijay Suresh Priya Anjali Pooja Sunita Deepa Kavita
""".split())
#: Large cities of the same countries.
PLACES = frozenset(x.strip() for x in """
    London, Manchester, Birmingham, New York, Los Angeles, Chicago, Houston, San Francisco, Berlin, Hamburg, München, Köln,
    Frankfurt, Stuttgart, Paris, Marseille, Lyon, Toulouse, Madrid, Barcelona, Valencia, Sevilla, Mumbai, Delhi, New Delhi,
    Bangalore, Bengaluru, Hyderabad, Chennai, Kolkata, Pune, Ahmedabad
""".split(","))
CAPITALISED = re.compile(r"(?<![\w@])[A-ZÀ-ÖØ-Þ][\w'’-]*(?: [A-ZÀ-ÖØ-Þ][\w'’-]*)*")
MOST_NAME_WORDS = 3
CONTEXT = 30
VOTE_TRUST = 1.4  # log odds of a vote by a labeler that is right four times out of five
ADD_FROM = 0.9  # probability from which a candidate counts as personal data

Candidate = tuple[str, int, int, bool]


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _digits(span: str) -> str:
    return "".join(c for c in span if "0" <= c <= "9")


ADDRESS_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
CHECKS: dict[str, Callable[[str], bool]] = {
    "email": lambda span: True,
    "ip": lambda span: all(len(part) < 4 and int(part or 0) <= 255 for part in (x.lstrip("0") for x in span.split("."))),
    "card": lambda span: 12 <= len(d := _digits(span)) <= 19 and passes_luhn(d),
    "phone": lambda span: 9 <= len(_digits(span)) <= 15,
}


@dataclass(frozen=True)
class Gazetteer:
    """Known given names, and places of one or two words."""

    names: frozenset[str] = GIVEN_NAMES
    places: frozenset[str] = PLACES

    def knows(self, kind: str, span: str) -> bool:
        return span in self.places if kind == "place" else span.split(" ", 1)[0] in self.names


def matches(text: str, kind: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches of a kind's pattern."""
    pattern = PATTERNS[kind]
    if kind != "email":
        yield from (m.span() for m in pattern.finditer(text))
        return
    done, at = 0, text.find("@")
    while at >= 0:  # an address begins where the run of its characters before the sign does
        found = pattern.match(text, done + len(text[done:at].rstrip(ADDRESS_CHARACTERS)))
        if found:
            yield found.span()
        done = found.end() if found else at + 1
        at = text.find("@", done)


def named(text: str, gazetteer: Gazetteer) -> Iterator[Candidate]:
    """Known names with the capitalised words after them, known places, and other short capitalised runs."""
    for run in CAPITALISED.finditer(text):
        words, start, i, known = run[0].split(" "), run.start(), 0, False
        while i < len(words):
            if words[i] in gazetteer.names:
                kind, size = "name", min(MOST_NAME_WORDS, len(words) - i)
            elif " ".join(words[i:i + 2]) in gazetteer.places:
                kind, size = "place", min(2, len(words) - i)
            else:
                kind, size = "place" if words[i] in gazetteer.places else "", 1
            length = sum(map(len, words[i:i + size])) + size - 1
            if kind:
                known = True
                yield kind, start, start + length, False
            start, i = start + length + 1, i + size
        if not known and 1 < len(words) <= MOST_NAME_WORDS:
            yield "name", *run.span(), False


def candidates(text: str, gazetteer: Gazetteer = Gazetteer()) -> list[Candidate]:
    """(kind, start, end, strict): strict ones by start and kind, then others that overlap none."""
    strict, loose, failed = [], [], []
    for kind in KINDS:
        for start, end in matches(text, kind):
            if CHECKS[kind](text[start:end]):
                strict.append((kind, start, end, True))
            elif kind != "card" or end - start >= 12:
                failed.append((kind, start, end, False))
    strict.sort(key=lambda own: (own[1], ORDER[own[0]]))
    if "at)" in text or "at]" in text:
        loose += [("email", *m.span(), False) for m in LOOSE["email"].finditer(text)]
    for kind in ("card", "phone"):
        loose += [(kind, *m.span(), False) for m in LOOSE[kind].finditer(text)]
    loose += failed
    loose += named(text, gazetteer)
    if not loose:
        return strict
    free, taken = [], bytearray(len(text))  # a mark for each character of a span
    for _, start, end, _ in strict:
        taken[start:end] = b"\1" * (end - start)
    for own in loose:
        _, start, end, _ = own
        if taken.find(1, start, end) < 0:
            free.append(own)
            taken[start:end] = b"\1" * (end - start)
    return strict + free


def votes(text: str, own: Candidate, gazetteer: Gazetteer = Gazetteer()) -> tuple[int, ...]:
    """What each labeler says of a candidate: 1 personal, -1 not, 0 nothing."""
    kind, start, end, _ = own
    span, before = text[start:end], text[max(0, start - CONTEXT):start].lower()
    hinted, against = int(any(word in before for word in HINTS[kind])), -int(any(word in before for word in AGAINST))
    if kind in NAMED:
        words, after = span.split(" "), text[end:end + CONTEXT].split(maxsplit=1)[:1]
        return (1 if gazetteer.knows(kind, span) else -1, int(hinted or not HINTS_AFTER.isdisjoint(after)), against,
                int(kind == "name" and len(set(words)) > 1), -int(any(word.strip(".,") in NO_PERSON for word in words + after)))
    digits, around = _digits(span), text[max(0, start - 1):start] + text[end:end + 1]
    return (
        int(bool(USUAL_FORM[kind].fullmatch(span))),
        1 if CHECKS[kind](span) else -1,
        hinted,
        against,
        -1 if any(c.isalnum() or c in "-_/" for c in around) else 1,
        -int(len(digits) > 3 and len(set(digits)) < 3),
    )


def features(text: str, own: Candidate, gazetteer: Gazetteer = Gazetteer()) -> tuple[int, ...]:
    """Shape and context of a span, each as one of a few values."""
    kind, start, end, _ = own
    if kind in NAMED:
        return ORDER[kind], *(vote + 1 for vote in votes(text, own, gazetteer))
    span, before = text[start:end], text[max(0, start - CONTEXT):start].lower()
    digits = _digits(span)
    return (ORDER[kind], min(len(digits) // 3, 7), min(sum(not c.isalnum() for c in span), 5),
            int(CHECKS[kind](span)), int(any(word in before for word in HINTS[kind])),
            int(any(word in before for word in AGAINST)), int(any(c.isalnum() for c in text[max(0, start - 1):start] + text[end:end + 1])),
            min(len(set(digits)) // 2, 4))


def estimate_labels(cast: np.ndarray, counts: np.ndarray, known: np.ndarray | None = None, rounds: int = 50) -> np.ndarray:
    """Probability that each combination of votes marks personal data.

    ``cast`` holds one combination a row.  Each labeler has its own odds of each vote for
    either truth; they start from the majority and are re-estimated in turn with the labels.
    The last rows may have ``known`` labels, which stay.
    """
    fixed = len(cast) - (0 if known is None else len(known))
    label = np.clip(0.5 + cast.sum(axis=1) / (2 * cast.shape[1]), 0.05, 0.95)
    for _ in range(rounds):
        if known is not None:
            label[fixed:] = known
        logit = 0.0
        for truth, sign in ((label, 1), (1 - label, -1)):
            weight = truth * counts
            logit = logit + sign * np.log((weight.sum() + 1) / (counts.sum() + 2))
            for column in cast.T:
                odds = np.array([weight[column == vote].sum() + 1 for vote in (-1, 0, 1)]) / (weight.sum() + 3)
                logit = logit + sign * np.log(odds[column + 1])
        label = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
    return label


def one_hot(rows: np.ndarray) -> np.ndarray:
    return np.hstack([np.ones((len(rows), 1)), *(np.eye(8)[column] for column in rows.T)])


def fit_logistic(x: np.ndarray, label: np.ndarray, counts: np.ndarray, steps: int = 30, shrink: float = 1.0) -> np.ndarray:
    """Weights by Newton's method on soft labels."""
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (counts * (label - p)) - shrink * weights
        curve = (x.T * (counts * p * (1 - p))) @ x + shrink * np.eye(len(weights))
        weights += np.linalg.solve(curve, slope)
    return weights


@dataclass
class SpanClassifier:
    weights: np.ndarray  # for numbers and addresses
    name_weights: np.ndarray
    gazetteer: Gazetteer = field(default_factory=Gazetteer)

    def find(self, text: str) -> list[Candidate]:
        """Strict spans and added ones, by start and kind."""
        found = candidates(text, self.gazetteer)
        kept = [own for own in found if own[3]]
        for is_name, weights in ((False, self.weights), (True, self.name_weights)):
            loose = [own for own in found if not own[3] and (own[0] in NAMED) == is_name]
            if loose:
                p = one_hot(np.array([features(text, own, self.gazetteer) for own in loose])) @ weights
                kept += [own for own, x in zip(loose, p) if x >= np.log(ADD_FROM / (1 - ADD_FROM))]
        return sorted(kept, key=lambda own: (own[1], ORDER[own[0]]))


def fit_names(cast: np.ndarray, shapes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Weights for names and places.

    Many corpora hold hardly any, and their votes alone can't tell names from other capitalised
    words.  So all possible combinations of votes, labelled as if all labelers were equally
    reliable, weigh as much as the corpus.
    """
    every = np.array(list(product((-1, 0, 1), repeat=5)))
    assumed = np.tile(1 / (1 + np.exp(-VOTE_TRUST * every.sum(axis=1))), len(NAMED))
    rows = np.vstack([np.column_stack([np.full(len(every), ORDER[kind]), every + 1]) for kind in NAMED])
    cast = np.vstack([cast.reshape(-1, 5), *[every] * len(NAMED)])
    counts = np.concatenate([counts, np.full(len(rows), max(1.0, counts.sum() / len(rows)))])
    label = estimate_labels(cast, counts, assumed)
    label[-len(rows):] = assumed
    return fit_logistic(one_hot(np.vstack([shapes.reshape(-1, 6), rows])), label, counts)


def train_classifier(docs: DataFrame, gazetteer: Gazetteer = Gazetteer()) -> SpanClassifier:
    """Fit labeler reliabilities and the classifier on the candidates of all texts."""
    def observe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = Counter((votes(text, own, gazetteer), features(text, own, gazetteer))
                           for text in (x.as_py() or "" for x in batch.column("text")) for own in candidates(text, gazetteer))
            yield pa.RecordBatch.from_arrays(
                [pa.array([v for v, _ in seen], pa.list_(pa.int32())), pa.array([f for _, f in seen], pa.list_(pa.int32())),
                 pa.array(list(seen.values()), pa.int64())], ["votes", "features", "n"])

    rows = (docs.select(F.col("text").cast("string")).mapInArrow(observe, "votes array<int>, features array<int>, n long")
            .groupBy("votes", "features").agg(F.sum("n")).orderBy("votes", "features").collect())
    numbers, names = ([r for r in rows if (r.features[0] >= len(KINDS)) == is_name] for is_name in (False, True))
    weights = np.r_[-30.0, np.zeros(64)]
    if numbers:
        cast, shapes, counts = (np.array([r[i] for r in numbers]) for i in range(3))
        weights = fit_logistic(one_hot(shapes), estimate_labels(cast, counts), counts)
    return SpanClassifier(weights, fit_names(*(np.array([r[i] for r in names], int) for i in range(3))), gazetteer)


SPANS = ArrayType(StructType([StructField("kind", StringType()), StructField("start", IntegerType()),
                              StructField("end", IntegerType()), StructField("strict", BooleanType())]))


def personal_spans(text: Column, classifier: SpanClassifier) -> Column:
    """Spans of a text in code points, end exclusive; none for null."""
    @F.arrow_udf(SPANS)
    def find(texts: pa.Array) -> pa.Array:
        names = ("kind", "start", "end", "strict")
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("strict", pa.bool_())]))
        return pa.array([[dict(zip(names, own)) for own in classifier.find(x.as_py())] for x in texts], kind)

    return find(F.coalesce(text.cast("string"), F.lit("")))


def mask_spans(text: Column, classifier: SpanClassifier) -> Column:
    """The text with every span replaced by its kind in angle brackets; null stays null."""
    @F.arrow_udf(StringType())
    def mask(texts: pa.Array) -> pa.Array:
        def masked(text: str | None) -> str | None:
            if text is None:
                return None
            parts, last = [], 0
            for kind, start, end, _ in classifier.find(text):
                if end > last:  # an overlapping span covers what the one before it left
                    parts += [text[last:start], f"<{kind}>"] if start >= last else []
                    last = end
            return "".join(parts) + text[last:]
        return pa.array([masked(x.as_py()) for x in texts], pa.string())

    return mask(text.cast("string"))


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data of every document: counts of strict spans, and all spans as text."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = docs.select("doc_id", personal_spans(F.col("text"), train_classifier(docs)).alias("found"))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    strict = F.filter("found", lambda s: s["strict"])
    counts = [F.expr(f"cast(size(filter(found, s -> s.strict and s.kind = '{kind}')) as long) as n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(joined(strict), 256).alias("base_sha256"), joined(F.col("found")).alias("spans"))
