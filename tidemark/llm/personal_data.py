"""Personal data in whole texts: fixed patterns plus a semi-Markov conditional random field.

Mail addresses, IP addresses, card numbers and phone numbers with a country code have exact patterns.  A
semi-Markov conditional random field adds kinds that have no exact pattern: spelled-out mail addresses,
national phone numbers, national id numbers and bank accounts.  It scores whole candidate spans (their
digit groups, check digits, separators, what touches them and the words before them), and a dynamic
program over spans of at most ``LONGEST`` tokens picks the best boundaries and kinds together.

Every such span holds an *anchor*: at least eight digits, a spelled-out "dot" or an "at" in brackets.  Text away from anchors can
only be outside, so the program runs around the anchors and still decides over the whole text.  The
weights are learnt at start from example sentences that :func:`examples` makes up.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
from functools import lru_cache
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame

from tidemark.llm.tokens import slices

BASE_KINDS = ("email", "ip", "card", "phone")
ADDED_KINDS = ("spelled_email", "local_phone", "national_id", "bank_account")
LONGEST = 24
LONGEST_NUMBER = 14
"""Tokens of a span that is not a spelled-out address."""
MOST_GROUPS = 8
"""Groups of digits in a span; numbers in more groups than this are tables, not entities."""

Span = tuple[str, int, int]

_LOCAL = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def luhn(digits: str) -> bool:
    """Whether a digit string passes the Luhn check."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def emails(text: str) -> list[Span]:
    """Mail addresses, leftmost first, in time proportional to the text."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at) if start < at else None
        free = domain.end() if domain else at + 1
        if domain:
            found.append(("email", start, free))
        at = text.find("@", free)
    return found


def base_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns, by kind and then by start."""
    found = emails(text)
    if not _DIGIT.search(text):
        return found
    for m in _IP.finditer(text):
        parts = [p.lstrip("0") for p in m[0].split(".")]
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return found


# --- the conditional random field ---------------------------------------------------------------

_TOKEN = re.compile(r"[A-Za-z]+|[0-9]+|[^\sA-Za-z0-9]")
_ANCHORS = (re.compile(r"[0-9](?:[ ().A-Z-]{0,3}[0-9]){7,}+"), re.compile(r"(?i)(?<![a-z])dot(?![a-z])|[\[(]at[\])]"))
_DIGIT = re.compile("[0-9]")
_SPELLED_DOT = r"(?:\.| ?[\[(]?dot[\])]? ?)"
_SPELLED = re.compile(rf"(?i)[\w+-]+(?:{_SPELLED_DOT}[\w+-]+)* ?[\[(]?at[\])]? ?[\w-]+(?:{_SPELLED_DOT}[\w-]+)+")
_DOT_AFTER = re.compile(rf"{_SPELLED_DOT}[\w-]", re.I)
_DOT_BEFORE = re.compile(rf"\w{_SPELLED_DOT}$", re.I)
_CUES = {"phone": "phone call tel telephone mobile fax", "id": "ssn social security id insurance",
         "bank": "iban account bank transfer", "mail": "email mail contact write",
         "other": "order invoice version isbn serial ticket number ref date"}
_CUE_OF = {w: k for k, ws in _CUES.items() for w in ws.split()}


def bank_check(value: str) -> bool:
    """Whether a compact bank account number passes its mod-97 check."""
    return re.fullmatch(r"[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}", value) is not None and int(
        "".join(str(int(c, 36)) for c in value[4:] + value[:4])) % 97 == 1


def span_features(text: str, start: int, end: int) -> list[str]:
    """What the model sees of a whole candidate span."""
    span = text[start:end]
    groups = "-".join(str(len(g)) for g in re.findall("[0-9]+", span))
    plain = not re.search(r"[^0-9 ().-]", span)
    cues = {_CUE_OF[w] for w in re.findall("[a-z]+", text[max(0, start - 30):start].lower())[-3:] if w in _CUE_OF}
    out = ["any", f"groups={groups}" if plain else "letters", f"marks={''.join(sorted(set(re.sub('[A-Za-z0-9]', '', span))))}"]
    out += [f"cue={c}" for c in sorted(cues)]
    if _SPELLED.fullmatch(span):
        out.append("spelled")
        if _DOT_AFTER.match(text, end) or _DOT_BEFORE.search(text[max(0, start - 8):start]):
            out.append("address goes on")
    if not plain and bank_check(span.replace(" ", "")):
        out.append("check97")
    if start and (text[start - 1].isalnum() or text[start - 1] in "+-./@_="):
        out.append("touched before")
    if end < len(text) and (text[end].isalnum() or re.match(r"[-./@_][A-Za-z0-9]", text[end:end + 2])):
        out.append("touched after")
    if re.match(r"[ -]?[0-9]", text[end:end + 2]) or re.search(r"[0-9][ -]?$", text[max(0, start - 2):start]):
        out.append("digits go on")
    return out


def candidates(text: str, tokens: list[tuple[int, int]]) -> list[tuple[int, int, list[str]]]:
    """Spans of tokens that may be an entity: first token, token after the last, features."""
    words = [text[s:e] for s, e in tokens]
    lower = [w.lower() for w in words]
    bracketed = (w == "at" and i and words[i - 1] in "[(" for i, w in enumerate(lower))
    digits, groups, ats, marked, dots, points = ([0, *accumulate(counts)] for counts in (
        (len(w) * w.isdigit() for w in words), (w.isdigit() for w in words), (w == "at" for w in lower), map(bool, bracketed),
        (w == "dot" for w in lower), (w == "." for w in words)))
    out = []
    for i, (start, _) in enumerate(tokens):
        if not (words[i].isalnum() or words[i] == "("):
            continue
        for j in range(i + 1, min(len(tokens), i + LONGEST) + 1):
            if groups[j] - groups[i] > MOST_GROUPS:
                break
            told = ats[j] > ats[i] and (dots[j] > dots[i] or marked[j] > marked[i] and points[j] > points[i])
            if (told or j - i <= LONGEST_NUMBER and digits[j] - digits[i] >= 8) and words[j - 1].isalnum():
                end = tokens[j - 1][1]
                if end - start > 80 or "\n" in text[start:end]:
                    break
                out.append((i, j, span_features(text, start, end)))
    return out


class SpanModel:
    """Weights of each feature for each added kind; outside has score 0."""

    def __init__(self) -> None:
        self.weights: dict[str, list[float]] = {}

    def scores(self, features: list[str]) -> list[float]:
        known = [self.weights[f] for f in features if f in self.weights]
        return [sum(w[k] for w in known) for k in range(len(ADDED_KINDS))]

    def fit(self, rows: list[tuple[str, list[Span]]], passes: int = 8, rate: float = 0.3) -> SpanModel:
        """Gradient ascent on the log-likelihood of the labelled segmentations."""
        prepared = []
        for text, spans in rows:
            tokens = [m.span() for m in _TOKEN.finditer(text)]
            gold = {(s, e): ADDED_KINDS.index(k) for k, s, e in spans}
            found = [(i, j, f, gold.get((tokens[i][0], tokens[j - 1][1]))) for i, j, f in candidates(text, tokens)]
            prepared.append((len(tokens), found))
            for *_, features, _ in found:
                for f in features:
                    self.weights.setdefault(f, [0.0] * len(ADDED_KINDS))
        for step in range(passes):
            for n, found in prepared:
                scored = [(i, j, self.scores(f)) for i, j, f, _ in found]
                ahead = _log_sums(n, scored)
                back = _log_sums(n, [(n - j, n - i, s) for i, j, s in scored])[::-1]
                for (i, j, features, kind), (_, _, score) in zip(found, scored):
                    for k, s in enumerate(score):
                        slope = (k == kind) - math.exp(ahead[i] + s + back[j] - ahead[n])
                        for f in features if abs(slope) > 1e-4 else ():
                            self.weights[f][k] += rate / (1 + step / 4) * slope
        return self

    def decode(self, text: str) -> list[Span]:
        """The best segmentation's entities (the most likely boundaries and kinds together)."""
        tokens = [m.span() for m in _TOKEN.finditer(text)]
        ending: dict[int, list[tuple[int, float, int]]] = {}
        for i, j, features in candidates(text, tokens):
            score = self.scores(features)
            kind = max(range(len(score)), key=score.__getitem__)
            if score[kind] > 0:
                ending.setdefault(j, []).append((i, score[kind], kind))
        best, came = [0.0], [None]
        for j in range(1, len(tokens) + 1):
            value, segment = best[j - 1], None
            for i, score, kind in ending.get(j, ()):
                if best[i] + score > value:
                    value, segment = best[i] + score, (i, kind)
            best.append(value)
            came.append(segment)
        found, j = [], len(tokens)
        while j:
            if came[j]:
                i, kind = came[j]
                found.append((ADDED_KINDS[kind], tokens[i][0], tokens[j - 1][1]))
                j = i
            else:
                j -= 1
        return found[::-1]


def _log_sums(n: int, scored: list[tuple[int, int, list[float]]]) -> list[float]:
    """Log of the summed weight of all segmentations of the first 0..n tokens."""
    ending: dict[int, list[tuple[int, float]]] = {}
    for i, j, scores in scored:
        ending.setdefault(j, []).extend((i, s) for s in scores)
    sums = [0.0]
    for j in range(1, n + 1):
        terms = [sums[j - 1], *(sums[i] + s for i, s in ending.get(j, ()))]
        top = max(terms)
        sums.append(top + math.log(sum(math.exp(t - top) for t in terms)))
    return sums


def examples(n: int = 350, seed: int = 11) -> list[tuple[str, list[Span]]]:
    """Made-up sentences with labelled spans, and look-alikes such as dates, orders and versions."""
    r = random.Random(seed)

    def digits(k: int) -> str:
        return "".join(r.choices("0123456789", k=k))

    def bank() -> str:
        body = digits(18)
        check = 98 - int(body + "131400") % 97
        value = f"DE{check:02d}{body}"
        return " ".join(value[i:i + 4] for i in range(0, 22, 4)) if r.random() < 0.5 else value

    def spelled() -> str:
        at, dot = r.choice([(" at ", " dot "), (" [at] ", " [dot] "), (" (at) ", " (dot) "), ("[at]", "[dot]"), (" [at] ", "."), ("(at)", ".")])
        name = r.choice(["jo", "kim.lee", "info", "sam7", f"kim{dot}lee"])
        host = dot.join(r.choices(["mail", "example", "host-4"], k=r.randint(1, 2)))
        value = name + at + host + dot + r.choice(["org", "com", "de"])
        return value.upper() if r.random() < 0.2 else value

    words = "the form says that we met near old town and this list was sent by them on time for us".split()
    entity = {
        "spelled_email": (spelled, _CUES["mail"]),
        "local_phone": (lambda: r.choice(["({}) {}-{}", "{}-{}-{}", "{}.{}.{}", "{} {} {}"]).format(digits(3), digits(3), digits(4)), _CUES["phone"]),
        "national_id": (lambda: f"{digits(3)}-{digits(2)}-{digits(4)}", _CUES["id"]),
        "bank_account": (bank, _CUES["bank"]),
    }
    decoys = [lambda: digits(r.randint(8, 20)), lambda: f"20{digits(2)}-0{r.randint(1, 9)}-{digits(2)} {digits(2)}:{digits(2)}",
              lambda: f"978-{digits(1)}-{digits(4)}-{digits(4)}-{digits(1)}", lambda: f"{digits(4)} {digits(4)} {digits(4)} {digits(4)}",
              lambda: f"{digits(3)}.{digits(2)}.{digits(3)}.{digits(2)}", lambda: f"v{digits(2)}.{digits(4)}.{digits(4)}",
              lambda: "a dot in the middle", lambda: "dot by dot", lambda: f"AB{digits(10)}", lambda: f"{digits(5)}-{digits(5)}"]
    rows = []
    for _ in range(n):
        text, spans = " ".join(r.choices(words, k=r.randint(1, 5))), []
        for _ in range(r.randint(1, 2)):
            kind = r.choice([*entity, None, None])
            make, cues = entity[kind] if kind else (r.choice(decoys), _CUES["other"])
            text += " " + r.choice(cues.split()) + r.choice([": ", " "]) if r.random() < 0.5 else " "
            value = make()
            spans += [(kind, len(text), len(text) + len(value))] if kind else []
            text += value + r.choice(["", ".", ","]) + " " + " ".join(r.choices(words, k=r.randint(1, 4)))
        rows.append((text, spans))
    return rows


@lru_cache(maxsize=1)
def trained_model() -> SpanModel:
    """The model fitted on the example sentences."""
    return SpanModel().fit(examples())


def added_spans(text: str, base: list[Span], model: SpanModel, margin: int = 100) -> list[Span]:
    """Spans the model adds around all anchors of a text; spans that touch a fixed one are left out."""
    islands: list[list[int]] = []
    anchors = [m.span() for m in _ANCHORS[0].finditer(text)] if _DIGIT.search(text) else []
    anchors = sorted(anchors + [m.span() for m in _ANCHORS[1].finditer(text)])
    for start, end in anchors:
        start, end = max(0, start - margin), min(len(text), end + margin)
        if islands and start <= islands[-1][1]:
            islands[-1][1] = end
        else:
            islands.append([start, end])
    found = [(k, s + start, e + start) for start, end in islands for k, s, e in model.decode(text[start:end])]
    return [x for x in found if not any(s < x[2] and x[1] < e for _, s, e in base)]


def written(spans: list[Span]) -> str:
    """``kind:start:end`` of spans, comma-joined."""
    return ",".join(f"{k}:{s}:{e}" for k, s, e in spans)


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Personal data of each document's whole text.

    Returns one row per input row: ``doc_id``; ``n_email``, ``n_ip``, ``n_card`` and ``n_phone``;
    ``base_sha256``, the digest of the fixed patterns' spans; ``spans``, all spans as comma-joined
    ``kind:start:end``, in code points with the end exclusive; and ``n_added``, how many of them the
    model added.  Spans are ordered by kind and start.

    A null or empty text has no spans.  Repeated rows are searched each; an empty table gives an empty
    result; other columns are ignored.
    """
    model = trained_model()
    key = documents.schema["doc_id"].dataType.simpleString()

    def search(batches):
        for batch in slices(batches):
            rows = []
            for text in batch.column(1).to_pylist():
                base = base_spans(text or "")
                added = sorted(added_spans(text or "", base, model), key=lambda x: (ADDED_KINDS.index(x[0]), x[1]))
                rows.append((*(sum(s[0] == k for s in base) for k in BASE_KINDS),
                             hashlib.sha256(written(base).encode()).hexdigest(), written(base + added), len(added)))
            names = ["doc_id", *(f"n_{k}" for k in BASE_KINDS), "base_sha256", "spans", "n_added"]
            types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t) for c, t in zip(zip(*rows), types))], names)

    return documents.select("doc_id", "text").mapInArrow(
        search, f"doc_id {key}, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string, n_added long")
