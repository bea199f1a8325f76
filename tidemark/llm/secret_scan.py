"""Secrets in whole texts: candidate strings, and a random forest that removes false positives.

Candidates are long runs of key characters that hold a digit, wherever they stand, every value given to a
name that speaks of secrets, and every password inside a URL, these two at any length.  A key or certificate
block between its BEGIN and END lines is one candidate.  Most candidates are hashes, ids, paths or placeholders.  A random forest trained on labelled findings decides which are secrets from the
string's length, how often neighbouring characters change kind, how much of it is made of dictionary
words, the file's path, and the words around it.
"""

from __future__ import annotations

import random
import re
import string
from bisect import bisect_left, bisect_right

import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tokens import slices

_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+={0,2}")
_DIGIT = re.compile("[0-9]")
_NAMED = re.compile(
    r"""(?:passw|pwd|secret|token|key|auth|bearer|credential|access|private|passphrase)[A-Za-z0-9_-]{0,40}["']?[ \t]{0,9}"""
    r"""(?::=|=>|[=:])[ \t]{0,9}(?:(?:bearer|basic)[ \t]+)?"""
    r"""(?:"([^"\n]+)"|'([^'\n]+)'|((?:(?![;&,][\w .-]{1,40}=)[^\s"'`])+))""", re.I)
_IN_URL = re.compile(r"""://[^\s/:@"']*:([^\s/"']+)@""")
_BLOCK = re.compile(r"-----BEGIN ([A-Z0-9 ]{1,60})-----(?:(?!-----).)*-----END \1-----", re.S)
_CLOSING = ".,;)]}>"

SECRET_WORDS = "password passwd pwd secret token key apikey auth bearer credential access private".split()
HARMLESS_WORDS = "sha commit digest hash checksum md5 etag uuid id revision build blob order invoice phone card version".split()
DICTIONARY = ("example sample test demo dummy placeholder changeme your here value name user admin path file index "
              "main page image static assets module package version build config default local data table").split()
TEST_PATHS = "test tests spec fixtures example examples docs sample samples vendor node_modules".split()


def kind(c: str) -> int:
    return 0 if c.isdigit() else 1 if c.islower() else 2 if c.isupper() else 3


def finding_features(value: str, before: str, after: str, path: str | None) -> list[float]:
    """Numbers that describe a finding: the string, its neighbours and its file."""
    n, low = len(value), value.lower()
    kinds = [kind(c) for c in value]
    changes = sum(a != b for a, b in zip(kinds, kinds[1:])) / max(1, n - 1)
    covered = sum(len(w) * low.count(w) for w in DICTIONARY) / n
    near = re.findall("[a-z0-9]+", re.sub("([a-z])([A-Z])", r"\1 \2", before).lower())[-3:]
    told, harmless = any(w in SECRET_WORDS for w in near), any(w in HARMLESS_WORDS for w in near)
    parts = set(re.split(r"[/.\\_-]", (path or "").lower()))
    return [
        float(n), changes, min(1.0, covered), len(set(value)) / min(n, 64), kinds.count(0) / n, kinds.count(2) / n,
        kinds.count(3) / n, float(value.startswith(("AKIA", "ASIA", "ghp_", "sk-", "xox")) or is_private_key(value)),
        float(re.fullmatch("[0-9a-fA-F-]+", value) is not None), float(value.count("-") == 4), float(value.count("/")),
        float(told), float(harmless), float(before.rstrip(" \"'")[-1:] in ("=", ":") and before != ""),
        float(after[:1] in ("\"", "'")), float(bool(parts & set(TEST_PATHS))),
        float(after[:1] == "@" and "://" in before), float(re.search(r"^[$<{%\[(]|[(\[]|\*\*|\.[a-z]+", value) is not None),
        sum(low.count(v) for v in "aeiou") / max(1, kinds.count(1) + kinds.count(2)),
    ]


def is_private_key(value: str) -> bool:
    """Whether a finding is a whole private-key block."""
    return value.startswith("-----BEGIN ") and "PRIVATE KEY" in value[:80].partition("\n")[0]


def named_values(text: str) -> list[tuple[int, int]]:
    """Values after a secret word with ``=`` or ``:``, and passwords in URLs."""
    if "=" not in text and ":" not in text:
        return []
    in_urls = [m.span(1) for m in _IN_URL.finditer(text)]
    found = list(in_urls)
    for m in _NAMED.finditer(text):
        start, end = m.span(m.lastindex)
        if m.lastindex == 3:
            end = start + len(m[3].rstrip(_CLOSING))
        inside = bisect_left(in_urls, (start, 0))
        if start < end and not (inside < len(in_urls) and in_urls[inside][1] <= end):
            found.append((start, end))
    return found


def findings_in(text: str) -> list[tuple[int, int]]:
    """Candidate strings of a text; a name before ``=`` is not part of its value.

    A run of key characters inside a named value is a candidate of its own only where the value has parts, and
    nothing that touches a key or certificate block is.
    """
    blocks = [m.span() for m in _BLOCK.finditer(text)] if "-----BEGIN " in text else []
    if not blocks:
        return loose_findings(text)
    ends = [end for _, end in blocks]

    def free(start: int, end: int) -> bool:
        i = bisect_right(ends, start)
        return i == len(blocks) or end <= blocks[i][0]

    return sorted([*blocks, *(span for span in loose_findings(text) if free(*span))])


def loose_findings(text: str) -> list[tuple[int, int]]:
    """Candidates outside key blocks."""
    named = named_values(text)
    runs = [m.span() for m in _CANDIDATE.finditer(text) if _DIGIT.search(m[0])] if _DIGIT.search(text) else []
    if not named:
        return runs
    whole = sorted(span for span in named if not re.search(r"[\s:?&]", text[slice(*span)]))
    before = [bisect_right(whole, (start, len(text))) - 1 for start, _ in runs]
    return sorted({*named, *(run for run, i in zip(runs, before) if i < 0 or whole[i][1] <= run[0])})


def labelled_findings(spark: SparkSession, n: int = 4800, seed: int = 5) -> DataFrame:
    """Made-up findings with a label, as a review of scanner output would give them.

    Columns: ``value``, ``before``, ``after``, ``path``, ``label`` (1 for a real secret).
    """
    r = random.Random(seed)
    pick = lambda letters, k: "".join(r.choices(letters, k=k))
    hexes, mixed = string.hexdigits[:16], string.ascii_letters + string.digits
    words = "the for and with from entry line note text when list old sent they".split()

    def named(value: str, names: list[str]) -> tuple[str, str, str]:
        quote = r.choice(["", "\"", "'"])
        return value, r.choice(["", "my_", "db "]) + r.choice(names) + r.choice(["=", " = ", ": "]) + quote, quote

    def loose(value: str) -> tuple[str, str, str]:
        return value, " ".join(r.choices(words, k=3)) + " ", " "

    def in_url(value: str) -> tuple[str, str, str]:
        scheme = r.choice(["postgres", "mysql", "https", "redis", "amqp", "mongodb"])
        return value, f"{scheme}://{r.choice(['admin', 'app', 'root', 'svc', ''])}:", "@" + r.choice("dhl1")

    def block(title: str, body: str) -> tuple[str, str, str]:
        lines = "\n".join(body[i:i + 64] for i in range(0, len(body), 64))
        return f"-----BEGIN {title}-----\n{lines}\n-----END {title}-----", r.choice(["", "key: |\n", "\n", "private_key = \""]), "\n"

    def password() -> str:
        word = "".join(r.choice("bcdfghklmnprstvw") + r.choice("aeiou") for _ in range(r.randint(2, 4))) + r.choice(["", "r", "n", "st"])
        word = r.choice([str.lower, str.capitalize])(word)
        if r.random() < 0.5:
            word = word.translate(str.maketrans("aeios", "43105"))
        return r.choice([
            word + r.choice("!&#-_@$.") + pick(string.digits, r.randint(1, 4)), word + pick(string.digits, r.randint(1, 4)),
            word + pick(string.digits, 1) + "-" + r.choice(["Prod", "Live", "db", "Main"]) + r.choice(["", "!", "#"]),
            pick(mixed + "!#$%&*+-_.?^~", r.randint(7, 24))])

    secrets = [lambda: loose("AKIA" + pick(string.ascii_uppercase + string.digits, 16)),
               lambda: named(pick(hexes, r.choice([16, 18, 20, 32, 40])), SECRET_WORDS),
               lambda: named(pick(mixed, r.randint(16, 44)), SECRET_WORDS),
               lambda: loose("ghp_" + pick(mixed, 36)), lambda: loose("sk-" + pick(mixed, 40)),
               lambda: named(password(), SECRET_WORDS), lambda: named(password(), SECRET_WORDS), lambda: in_url(password()),
               lambda: named(pick(string.ascii_letters, r.randint(16, 44)), SECRET_WORDS),
               lambda: block(r.choice(["", "RSA ", "EC ", "OPENSSH "]) + "PRIVATE KEY", pick(mixed + "+/", r.randint(120, 1700)))]
    code = ["get_token()", "os.environ['KEY']", "${DB_PASSWORD}", "<password>", "{{ secret }}", "********", "xxxxxx", "None", "null",
            "true", "false", "changeme", "password", "secret", "your_password", "config.password", "self.token", "getpass()",
            "parseTokenFromHeader", "$PASSWORD", "%s", "str", "string", "example", "required", "optional"]
    uuid = lambda: "-".join(pick(hexes, k) for k in (8, 4, 4, 4, 12))
    harmless = [lambda: named(pick(hexes, r.choice([32, 40, 64])), HARMLESS_WORDS), lambda: loose(uuid()),
                lambda: loose(pick(hexes, 40)), lambda: loose(pick(string.digits, r.randint(16, 20))),
                lambda: named("".join(r.choices(DICTIONARY, k=4)) + pick("0123", 1), SECRET_WORDS),
                lambda: named("x" * r.randint(15, 30) + "1", SECRET_WORDS),
                lambda: loose("/".join(r.choices(DICTIONARY + words, k=5)) + pick("0123", 1)),
                lambda: loose("_".join(r.choices(DICTIONARY + words, k=5)) + pick("0123", 2)),
                lambda: named(r.choice(code), SECRET_WORDS), lambda: named(r.choice(code), SECRET_WORDS),
                lambda: named(r.choice(words + DICTIONARY), SECRET_WORDS), lambda: in_url(r.choice(code[2:16])),
                lambda: named(pick(string.digits, r.randint(1, 5)), SECRET_WORDS),
                lambda: named("".join(r.choice("bdfgklmnprst") + r.choice("aeiou") for _ in range(r.randint(1, 5))), SECRET_WORDS),
                lambda: block(r.choice(["CERTIFICATE", "PUBLIC KEY", "RSA PUBLIC KEY"]), pick(mixed + "+/", r.randint(120, 1700)))]
    rows = []
    for i in range(n):
        value, before, after = r.choice(secrets if i % 2 else harmless)()
        folder = r.choice(["src", "app", "conf", "lib"]) if i % 2 or r.random() < 0.6 else r.choice(TEST_PATHS)
        rows.append((value, before, after, None if r.random() < 0.5 else f"{folder}/{r.choice(words)}.py", i % 2))
    return spark.createDataFrame(rows, "value string, before string, after string, path string, label int")


def fit_secret_filter(findings: DataFrame, trees: int = 20, depth: int = 7) -> RandomForestClassificationModel:
    """A random forest over labelled findings (the columns of :func:`labelled_findings`)."""
    describe = F.udf(lambda *finding: finding_features(*finding), "array<double>")
    rows = findings.select(F.col("label").cast("double").alias("label"),
                           array_to_vector(describe("value", "before", "after", "path")).alias("features")).coalesce(1)
    return RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=3, cacheNodeIds=False).fit(rows)


def scan_secrets(documents: DataFrame, model: RandomForestClassificationModel, path: str | None = None,
                 threshold: float = 0.5) -> DataFrame:
    """Secrets in each document's whole text.

    ``path`` names a column with the file's path, if there is one.  Returns one row per secret:
    ``doc_id``, ``start`` and ``end`` (code points, end exclusive), ``value_sha256`` (so that reports do
    not repeat the secret) and ``score``.  Documents without secrets have no row.

    Null and empty texts hold none, a null path counts as unknown, repeated rows are scanned each, and an
    empty table gives an empty result.
    """
    key = documents.schema["doc_id"].dataType.simpleString()
    rows = documents.select("doc_id", "text", (F.col(path).cast("string") if path else F.lit(None).cast("string")).alias("path"))

    def search(batches):
        for batch in slices(batches):
            at, spans, values, features = [], [], [], []
            for i, (text, file) in enumerate(zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())):
                for start, end in findings_in(text or ""):
                    at.append(i)
                    spans.append((start, end))
                    values.append(text[start:end])
                    features.append(finding_features(values[-1], text[max(0, start - 40):start], text[end:end + 2], file))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(at, pa.int64())), pa.array([s for s, _ in spans], pa.int64()),
                 pa.array([e for _, e in spans], pa.int64()), pa.array(values, pa.string()),
                 pa.array(features, pa.list_(pa.float64()))], ["doc_id", "start", "end", "value", "x"])

    found = rows.mapInArrow(search, f"doc_id {key}, start long, end long, value string, x array<double>")
    scored = model.transform(found.withColumn("features", array_to_vector("x")))
    return (scored.withColumn("score", F.get(vector_to_array("probability"), F.lit(1))).where(F.col("score") >= threshold)
            .select("doc_id", "start", "end", F.sha2("value", 256).alias("value_sha256"), "score"))
