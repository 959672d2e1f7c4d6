"""Finds credentials in text and removes false positives with a random forest.

Every unbroken string of ``LEAST`` or more token characters is a finding. So are,
at any length and with any characters, the value after a name such as
``password`` and the password in an address. The forest judges a finding by its
length, how its characters follow each other compared with ordinary words, how
much of it is made of dictionary words, signs of a path or address, and the words
next to it. It is trained from labelled findings: those in the texts whose
surroundings settle the matter (a quoted value assigned to a credential's name is
one, a string amid plain prose is not), and made ones, which set credentials,
hashes, ids, paths and the like in their usual forms between words of the texts.
Reviewed findings can be passed as well.

A null or empty text has no findings. Repeated rows have each their own. Where
findings overlap, each byte belongs to the first. Without any words to learn from
nothing is taken for a credential.
"""

from __future__ import annotations

import random
import re
import string
import uuid
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.staging import staged
from feedlens.llm.textbytes import Texts, release_memory, runs_of, text_blocks, texts_of
from feedlens.sources.tables import read_table

LEAST = 20
BEFORE, BEHIND = 48, 12
DECISION = 0.5
DICTIONARY_WORDS = 3000
MOST_HELD = 200_000
REDACTED = "[secret]"
OUTSIDE = np.array([not (chr(b).isalnum() and b < 128 or chr(b) in "_-+/=") for b in range(256)])
NAME = rb"(?:token|secret|password|passwd|pwd|api_?key|access_?key|credential)[a-z0-9_-]*[\"']?\s*"
NAMED = re.compile(NAME + rb"$", re.IGNORECASE)
ASSIGNED = re.compile(NAME + rb"[=:]\s*[\"']$", re.IGNORECASE)
# What may introduce a credential without a sign, so that such a string settles nothing.
INTRODUCED = re.compile(rb"(?:bearer|basic|key|token|secret|password)\W*$|[=:\"'@/]\s*$", re.IGNORECASE)
SIGN = re.compile(rb"[=:](?:\s*([\"'])|[ \t]*(?=[^\s\"'=:]))")
# What follows an opening quote up to the closing one, on the same line.
QUOTED = {quote: re.compile(rb"(?:\\[^\r\n]|[^\\\r\n%c])+(?=%c)" % (quote, quote)) for quote in b"\"'"}
PLAIN = re.compile(rb"[^\s\"'<>,;]+")
ADDRESS = re.compile(rb"://[^\s:/@\"'<>]*:([^\s/@\"'<>]+)@")
WORD = re.compile(rb"[A-Za-z]{2,}")
CLASS = np.array([0 if chr(b).islower() else 1 if chr(b).isupper() else 2 if chr(b).isdigit() else 3 for b in range(128)] + [3] * 128)


# Usual forms of credentials and of harmless strings, by the kind of value in them; WORD stands for any word.
CREDENTIALS = {
    "password": ['password = "{}"', "password: {}", "passwd={}", "pwd='{}'", "db_password: {}", "https://WORD:{}@example.org/", "postgres://WORD:{}@WORD/main", "WORD://WORD:{}@WORD.WORD/"],
    "key": ['api_key = "{}"', "export API_KEY={}", "access_key: {}", "aws_secret_access_key = {}", "client_secret={}", "Authorization: Bearer {}", 'token = "{}"', "token: {}"],
}
HARMLESS = {
    "hex": ["commit {}", 'commit: "{}"', "sha256:{}", 'checksum = "{}"', "digest: {}", 'id: "{}"', '"object_id": "{}"', "hash={}", "revision {}", 'etag: "{}"'],
    "uuid": ["request_id={}", 'id: "{}"', "session {}", "{}"],
    "path": ["see {}", "https://example.org{}", 'file = "{}"', "{}"],
    "identifier": ["call {}", "name: {}", 'function = "{}"', "{}"],
    "word": ["password: {}", "the secret: {}", "token: {}", "credentials: {}"],
    "number": ["max_tokens = {}", "tokens: {}", "password_length={}"],
    "image": ["data:image/png;base64,{}"],
}


def named_values(texts: Texts) -> Iterator[tuple[int, int]]:
    """First and last byte of the values assigned to the name of a credential, and of passwords in addresses."""
    data, done = texts.data.tobytes(), 0

    def text_around(at: int) -> tuple[int, int]:
        text = int(np.searchsorted(texts.offsets, at, "right"))
        return int(texts.offsets[text - 1]), int(texts.offsets[text])

    for sign in SIGN.finditer(data):
        at, start = sign.start(), sign.end()
        if at < done or not NAMED.search(data, max(0, at - BEFORE), at):
            continue
        low, high = text_around(at)
        if start < high and NAMED.search(data, max(low, at - BEFORE), at):
            if value := (QUOTED[data[start - 1]] if sign[1] else PLAIN).match(data, start, high):
                done = value.end()
                yield value.span()
    for address in ADDRESS.finditer(data):
        if address.end() <= text_around(address.start())[1]:
            yield address.span(1)


def findings(texts: Texts) -> Iterator[tuple[int, int, int, bytes, bytes, bytes]]:
    """Long unbroken strings and named values: text, first and last byte in it, the string, and the bytes around it.

    They come in order. A string within a named value follows that value; one
    that holds both name and value is left out in favour of the value.
    """
    starts, ends = runs_of(texts, OUTSIDE)
    long = ends - starts >= LEAST
    starts, ends = starts[long], ends[long]
    named = np.array(sorted(named_values(texts)), np.int64).reshape(-1, 2)
    # The first named value that begins behind the start of each string.
    inner = np.append(named[:, 0], np.iinfo(np.int64).max)[np.searchsorted(named[:, 0], starts, "right")]
    whole = inner >= ends
    spans = {*zip(starts[whole].tolist(), ends[whole].tolist()), *map(tuple, named.tolist())}
    for start, end in sorted(spans, key=lambda span: (span[0], -span[1])):
        text = int(np.searchsorted(texts.offsets, start, "right")) - 1
        low, high = int(texts.offsets[text]), int(texts.offsets[text + 1])
        around = texts.data[max(low, start - BEFORE) : start].tobytes(), texts.data[end : min(high, end + BEHIND)].tobytes()
        yield text, start - low, end - low, texts.data[start:end].tobytes(), *around


def labelled_findings(docs: DataFrame) -> DataFrame:
    """Findings of ``docs`` whose surroundings tell what they are: value, before, behind, is_secret."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in text_blocks(batches):
            rows, last = [], (-1, 0)
            for text, _, end, value, before, behind in findings(texts):
                if (text, end) <= last:  # part of a named value
                    continue
                last = text, end
                assigned = bool(ASSIGNED.search(before)) and behind[:1] in (b'"', b"'")
                if assigned or len(value) >= LEAST and not INTRODUCED.search(before):
                    rows.append((value, before, behind, assigned))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], names=["value", "before", "behind", "is_secret"])

    return docs.select("text").mapInArrow(run, "value binary, before binary, behind binary, is_secret boolean")


def made_findings(words: list[str], each: int, seed: int = 19) -> list[tuple[bytes, bytes, bytes, bool]]:
    """Findings in made texts, ``each`` for every usual form: value, before, behind, is_secret."""
    draw = random.Random(seed)
    letters, digits = string.ascii_letters, string.digits
    some = lambda signs, low, high: "".join(draw.choices(signs, k=draw.randint(low, high)))
    hexed = lambda: "".join(draw.choices("0123456789abcdef", k=draw.choice([24, 32, 40, 64])))
    coded = lambda low, high: some(letters + digits + "+/", low, high) + draw.choice(["", "="])
    values = {
        "password": lambda: draw.choice([some(letters + digits + "!#$%&*.?^~", 8, 20), draw.choice(words) + some(digits + "!#$%", 2, 5)]),
        "key": lambda: draw.choice([hexed, lambda: some(letters + digits, 20, 48), lambda: some(letters, 2, 4) + "_" + some(letters + digits, 20, 40), lambda: coded(30, 60)])(),
        "hex": hexed,
        "uuid": lambda: str(uuid.UUID(int=draw.getrandbits(128))),
        "path": lambda: "".join("/" + w for w in draw.choices(words, k=draw.randint(4, 8))),
        "identifier": lambda: draw.choice(["_", "-", ""]).join(draw.choices(words, k=draw.randint(4, 7))),
        "word": lambda: draw.choice(words),
        "number": lambda: some(digits, 1, 5),
        "image": lambda: coded(60, 200),
    }
    texts, spans = [], []
    for is_secret, forms in ((True, CREDENTIALS), (False, HARMLESS)):
        for kind, form in [(kind, form) for kind, own in forms.items() for form in own for _ in range(each)]:
            lead, tail = re.sub("WORD", lambda _: draw.choice(words), form).split("{}")
            lead, value = " ".join([*draw.choices(words, k=5), lead]), values[kind]()
            texts.append(lead + value + " ".join([tail, *draw.choices(words, k=3)]))
            spans.append((len(lead), len(lead) + len(value), is_secret))
    found = findings(texts_of(pa.array(texts)))
    return [(value, before, behind, spans[text][2] and start < spans[text][1] and end > spans[text][0]) for text, start, end, value, before, behind in found]


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each word of ASCII letters occurs in all texts, in lower case: (word, n)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()
        rows = lambda: pa.RecordBatch.from_arrays([pa.array(seen, pa.binary()).cast(pa.string()), pa.array(seen.values(), pa.int64())], names=["word", "n"])
        for _, texts in text_blocks(batches):
            data, offsets = texts.data.tobytes().lower(), texts.offsets.tolist()
            for start, end in zip(offsets, offsets[1:]):
                seen.update(WORD.findall(data, start, end))
            if len(seen) > MOST_HELD:
                yield rows()
                seen.clear()
        yield rows()

    return docs.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def letter_pairs(counted: DataFrame) -> np.ndarray:
    """How often each byte follows another within the ``counted`` words (word, n), as a 256 x 256 array."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(1 << 16)
        for batch in batches:
            words = texts_of(batch.column(0))
            codes, sizes = words.data.astype(np.int64), np.diff(words.offsets)
            if len(codes) > 1:
                weights = np.repeat(batch.column(1).to_numpy(), sizes).astype(float)
                weights[words.offsets[1:][sizes > 0] - 1] = 0  # the last letter of a word has none behind it
                sums += np.bincount(codes[:-1] * 256 + codes[1:], weights[:-1], 1 << 16)
        used = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(sums[used])], names=["pair", "n"])

    pairs = np.zeros(1 << 16)
    for row in counted.mapInArrow(run, "pair long, n double").groupBy("pair").agg(F.sum("n").alias("n")).collect():
        pairs[row["pair"]] = row["n"]
    return pairs.reshape(256, 256)


@dataclass
class SecretFilter:
    """Statistics of ordinary words and a forest of decision trees, each an array of (feature, cut, left, right, share)."""

    transitions: np.ndarray = field(default_factory=lambda: np.zeros((256, 256)))
    dictionary: frozenset[bytes] = frozenset()
    neighbours: dict[bytes, float] = field(default_factory=dict)
    usual: float = 0.0
    trees: list[np.ndarray] = field(default_factory=list)

    def features(self, value: bytes, before: bytes, behind: bytes) -> list[float]:
        codes = np.frombuffer(value, np.uint8)
        kinds = CLASS[codes]
        pairs = self.transitions[codes[:-1], codes[1:]]
        near = [self.neighbours.get(w.lower(), self.usual) for w in WORD.findall(before)[-2:]]
        return [
            len(value),
            pairs.mean() if len(pairs) else 0.0,
            self.covered(value.lower()),
            (kinds[1:] != kinds[:-1]).mean() if len(pairs) else 0.0,
            (kinds == 2).mean(),
            len(set(value)) / len(value),
            value.count(b"/") + before.endswith((b"/", b".", b"@")) + behind.startswith((b"/", b".", b"@")),
            near[-1] if near else self.usual,
            near[0] if near else self.usual,
            before.endswith((b'"', b"'")) + behind.startswith((b'"', b"'")),
            before.rstrip(b" \"'").endswith((b"=", b":")),
            behind.startswith(b"@"),
        ]

    def covered(self, value: bytes) -> float:
        """Share of ``value`` that dictionary words make up, longest first from the left."""
        at = found = 0
        while at < len(value):
            size = next((n for n in range(8, 2, -1) if value[at : at + n] in self.dictionary), 0)
            found += size
            at += size or 1
        return found / len(value)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Share of trees' votes for a credential, per row of features."""
        votes = np.zeros(len(rows))
        for tree in self.trees:
            node = np.zeros(len(rows), np.int64)
            while (inner := tree[node, 0] >= 0).any():
                at = np.flatnonzero(inner)
                own = tree[node[at]]
                node[at] = np.where(rows[at, own[:, 0].astype(int)] <= own[:, 1], own[:, 2], own[:, 3])
            votes += tree[node, 4]
        return votes / max(1, len(self.trees))


def _grow(x: np.ndarray, y: np.ndarray, rng: np.random.Generator, depth: int) -> np.ndarray:
    """One decision tree on a bootstrap sample; every split looks at a random third of the features."""
    nodes: list[list[float]] = []

    def split(rows: np.ndarray, depth: int) -> int:
        at, own = len(nodes), y[rows]
        nodes.append([-1, 0, 0, 0, own.mean()])
        best = (own.var() * len(own) - 1e-9, None)
        for f in rng.permutation(x.shape[1])[: 1 + x.shape[1] // 3] if depth and 0 < own.mean() < 1 else ():
            for cut in np.unique(np.quantile(x[rows, f], np.linspace(0.05, 0.95, 12))):
                low = x[rows, f] <= cut
                if 0 < low.sum() < len(rows):
                    spread = own[low].var() * low.sum() + own[~low].var() * (~low).sum()
                    best = min(best, (spread, (f, cut)), key=lambda b: b[0])
        if best[1]:
            low = x[rows, best[1][0]] <= best[1][1]
            nodes[at][:4] = [*best[1], split(rows[low], depth - 1), split(rows[~low], depth - 1)]
        return at

    split(rng.integers(0, len(y), len(y)), depth)
    return np.array(nodes, float)


def train_secret_filter(labelled: DataFrame, words: DataFrame, max_findings: int = 3000, made: int = 40, trees: int = 25, depth: int = 8) -> SecretFilter:
    """Train from ``labelled`` (value, before, behind, is_secret) and the plain texts of ``words``.

    A sample of about ``max_findings`` findings of either kind is used, with
    ``made`` more for every usual form of credentials and harmless strings.
    Ordinary words are counted over all texts; the most common ones form the
    dictionary.
    """
    counted = staged(word_counts(words), "ordinary-words")
    common = [r["word"] for r in counted.orderBy(F.desc("n"), "word").limit(DICTIONARY_WORDS).collect()]
    known = staged(labelled.where("is_secret is not null and value is not null"), "labelled-findings")
    shares = {r["is_secret"]: min(1.0, max_findings / r["n"]) for r in known.groupBy("is_secret").agg(F.count("*").alias("n")).collect()}
    rows = [tuple(bytes(r[c] or b"") for c in ("value", "before", "behind")) + (r["is_secret"],) for r in known.sampleBy("is_secret", shares, seed=13).collect()]
    rows += made_findings(common, made) if common else []
    y = np.array([row[3] for row in rows], float)
    if len(set(y)) < 2:
        return SecretFilter()
    pairs = letter_pairs(counted) + 1
    own = SecretFilter(np.log(pairs / pairs.sum(1, keepdims=True)), frozenset(w.encode() for w in common if len(w) > 2), usual=float(y.mean()))
    near: dict[bytes, list[float]] = {}
    for (_, before, _, _), label in zip(rows, y):
        for word in WORD.findall(before)[-2:]:
            near.setdefault(word.lower(), []).append(label)
    own.neighbours = {w: (sum(v) + 5 * own.usual) / (len(v) + 5) for w, v in near.items() if len(v) > 4}
    x = np.array([own.features(*row[:3]) for row in rows], float)
    rng = np.random.default_rng(41)
    own.trees = [_grow(x, y, rng, depth) for _ in range(trees)]
    return own


def _judged(texts: Texts, model: SecretFilter) -> list[tuple[int, int, int, float]]:
    """Text, first and last byte, and score of each finding taken for a credential."""
    found = list(findings(texts))
    if not found or not model.trees:
        return []
    scores = model.score(np.array([model.features(*row[3:]) for row in found], float))
    judged, last = [], (-1, 0)
    for (text, start, end, *_), score in zip(found, scores):
        if score >= DECISION and (text, end) > last:
            judged.append((text, max(start, last[1]) if text == last[0] else start, end, float(score)))
            last = text, end
    return judged


def scan_secrets(docs: DataFrame, model: SecretFilter, id_column: str = "doc_id") -> DataFrame:
    """One row per credential: the document's id, its byte range in the text and the forest's score."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_blocks(batches):
            if rows := _judged(texts, shared.value):
                text, start, end, score = map(list, zip(*rows))
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(text)), pa.array(start), pa.array(end), pa.array(score)], names=["id", "start", "end", "score"])

    rows = docs.select(F.col(id_column).alias("id"), "text")
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, start long, end long, score double").withColumnRenamed("id", id_column)


def redact_secrets(docs: DataFrame, model: SecretFilter) -> DataFrame:
    """``docs`` with every credential in ``text`` replaced by a mark; all rows and other columns stay."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_blocks(batches):
            spans: dict[int, list[tuple[int, int]]] = {}
            for text, start, end, _ in _judged(texts, shared.value):
                spans.setdefault(text, []).append((start, end))
            if spans:
                column = batch.column(at).to_pylist()
                for text, own in spans.items():
                    raw = column[text].encode()
                    for start, end in reversed(own):
                        raw = raw[:start] + REDACTED.encode() + raw[end:]
                    column[text] = raw.decode()
                batch = batch.set_column(at, batch.schema.field(at), pa.array(column, batch.schema.field(at).type))
            yield batch

    return docs.mapInArrow(run, docs.schema)


def trained_filter(docs: DataFrame) -> SecretFilter:
    """A filter trained from the findings in ``docs`` that their surroundings settle, and from made ones."""
    trained = train_secret_filter(labelled_findings(docs), docs)
    release_memory()
    return trained


def secrets_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in all documents."""
    docs = read_table(spark, tables_dir, "documents")
    return scan_secrets(docs, trained_filter(docs))
