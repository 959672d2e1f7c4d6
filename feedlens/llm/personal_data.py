"""Finds personal data - mail addresses, IP addresses, payment cards and phone numbers - with column expressions alone.

Strict patterns find what is well formed and passes its checks. Beyond that,
generous patterns propose further spans, overlapping ones too: numbers that run
into their neighbours, phone numbers without a plus sign, addresses written with
"at" and "dot". Boosted trees judge each proposal by its format and the words
before it, and a threshold for each kind, set on examples held out of training,
decides. Nothing is labelled in a corpus, so the trees learn from examples: usual
ways to write such data, and usual harmless numbers, set between words of the
corpus itself.

A text is cut once into the stretches that can hold anything, and all else works
on those, so a document costs two searches for each of three patterns whatever it
holds. There is no shuffle. A null text counts as empty; rows are judged one by
one, so repeated rows get equal results and other columns play no part.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.staging import staged
from feedlens.sources.tables import read_table

KINDS = ["email", "ip", "card", "phone"]
EMAIL, IP, CARD, PHONE = range(4)
#: Proposals are judged by so many characters before and after them.
BEFORE, AFTER = 40, 8
#: A proposal overlaps at most so many others on either side.
NEIGHBOURS = 16
#: Place of the check digit's verdict among the features.
LUHN = 8

_LOCAL, _HOST, _OCTET = "[A-Za-z0-9._%+-]", "[A-Za-z0-9-]", "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
# Quantifiers are possessive and searches start at the head of a run, so that long runs take linear time.
# \G lets a search go on inside a run that the match before it ended in.
STRICT = {
    EMAIL: rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@{_HOST}++(?:\.{_HOST}++)++",
    IP: r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    CARD: r"[0-9](?:[ -]?[0-9])++",
    PHONE: r"\+[0-9][ ().0-9-]+[0-9]",
}
# Stretches of text: numbers with what may stand between their digits, words around an @, and spelled-out forms.
NUMBERS = r"\+?\(?[0-9](?:[ ().+-]*+[0-9]){3,}+"
MAILS = rf"(?<!{_LOCAL}){_LOCAL}*+@[A-Za-z0-9._%+@-]*+"
_AT, _DOT = r"(?: ?[\[({<] ?(?:at|AT) ?[\])}>] ?| (?:at|AT) )", r"(?: ?[\[({<] ?(?:dot|DOT) ?[\])}>] ?| (?:dot|DOT) |\.)"
SPELLED = rf"(?<!{_LOCAL}){_LOCAL}{{1,64}}{_AT}{_HOST}{{1,63}}(?:{_DOT}{_HOST}{{2,63}}){{1,4}}|(?<![0-9A-Za-z:.])(?:[0-9A-Fa-f]{{0,4}}:){{2,7}}[0-9A-Fa-f]{{1,4}}(?![0-9A-Za-z:])"
PROPOSED = {
    IP: r"(?<![0-9])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![0-9])",
    CARD: r"(?<![0-9])(?:[0-9]{4}(?:[ .-]?[0-9]{4}){2}[ .-]?[0-9]{1,7}|[0-9]{4}[ .-]?[0-9]{6}[ .-]?[0-9]{5})(?![0-9])",
    PHONE: r"(?<![0-9])(?:\+?[0-9]{1,3}[ .-]?)?\(?[0-9]{2,4}\)?[ .-]?[0-9]{3,4}[ .-]?[0-9]{3,4}(?![0-9])",
}
# Words that announce each kind, in the languages of the corpus and English.
HINTS = {
    EMAIL: r"(?i)(mail|contact|write to|reach|schreib|escrib|écri)",
    IP: r"(?i)(\bip\b|host|server|address|client|login|servidor|serveur)",
    CARD: r"(?i)(card|visa|master|credit|debit|karte|tarjeta|carte|payment)",
    PHONE: r"(?i)(phone|\btel|call|mobile|\bfax|cell|sms|whats|handy|anruf|llam|móvil|appel)",
}


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _flag(condition: Column) -> Column:
    return F.when(condition, 1.0).otherwise(0.0)


def pieces(text: Column, pattern: str) -> Column:
    """All matches of ``pattern`` with their place and surroundings: array of (start, piece, before, after).

    The gaps between matches give their places. Lengths are summed by blocks, so
    that a text with very many matches doesn't take time with their square.
    """

    def placed(matches: Column, gaps: Column) -> Column:
        width = F.ceil(F.sqrt(F.size(matches))).cast("int")
        total = lambda lengths: F.aggregate(lengths, F.lit(0), lambda a, b: a + b)
        lengths = F.transform(matches, lambda m, i: F.length(gaps[i]) + F.length(m))
        return _let(
            lengths,
            lambda lengths: _let(
                F.transform(F.sequence(F.lit(0), width), lambda b: total(F.slice(lengths, b * width + 1, width))),
                lambda blocks: F.transform(
                    matches,
                    lambda m, i: F.struct(
                        (total(F.slice(blocks, F.lit(1), F.floor(i / width).cast("int"))) + total(F.slice(lengths, i - i % width + 1, i % width)) + F.length(gaps[i])).alias("start"),
                        m.alias("piece"),
                        F.right(gaps[i], F.lit(BEFORE)).alias("before"),
                        F.left(gaps[i + 1], F.lit(AFTER)).alias("after"),
                    ),
                ),
            ),
        )

    none = F.array().cast("array<struct<start:int,piece:string,before:string,after:string>>")
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return _let(found, lambda matches: F.when(F.size(matches) == 0, none).otherwise(_let(F.split(text, pattern, -1), lambda gaps: placed(matches, gaps))))


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _valid(kind: int, piece: Column) -> Column:
    """The checks that a strict match must pass."""
    if kind == IP:
        return piece.rlike(rf"\A{_OCTET}(?:\.{_OCTET}){{3}}\z")
    if kind == CARD:
        return _let(_digits(piece), lambda d: F.length(d).between(12, 19) & F.call_function("luhn_check", d))
    if kind == PHONE:
        return F.length(_digits(piece)).between(9, 15)
    return F.lit(True)


def features(kind: Column, piece: Column, before: Column, after: Column) -> Column:
    """What the trees see of a proposal: its format, what it touches, and whether a word announces it."""
    groups = F.transform(F.regexp_extract_all(piece, F.lit("[0-9]+"), F.lit(0)), F.length)
    hint = F.lit(False)
    for k, words in HINTS.items():
        hint = hint | ((kind == k) & before.rlike(words))
    return _let(
        groups,
        lambda groups: F.array(
            kind.cast("double"),
            F.length(_digits(piece)).cast("double"),
            F.size(groups).cast("double"),
            F.coalesce(F.array_max(groups), F.lit(0)).cast("double"),
            F.coalesce(F.get(groups, F.size(groups) - 1), F.lit(0)).cast("double"),
            _flag(piece.rlike(r"[\[({<]")),
            _flag(piece.rlike(r"[ -]")),
            _flag(piece.contains(".")),
            _flag(F.call_function("luhn_check", _digits(piece))),
            _flag(piece.rlike(rf"\A{_OCTET}(?:\.{_OCTET}){{3}}\z")),
            _flag(piece.rlike(r"\A(?:19|20)[0-9]{2}(?![0-9]{3}[ .-]?[0-9]{4}\z)")),
            _flag(piece.rlike(r"\A(?:0|\+|\()")),
            _flag(before.rlike(r"[\p{L}0-9_.:/=#-]\z") | after.rlike(r"\A(?:[\p{L}0-9_/=-]|[.:][0-9])")),
            F.size(F.split(piece, ":")).cast("double"),
            _flag(hint),
        ),
    )


def proposals(text: Column) -> Column:
    """All strict matches and generous proposals in ``text``: array of (start, kind, end, strict, features).

    Features are null for strict matches, which need no judgement.
    """

    def span(kind: Column, start: Column, piece: Column, strict: Column, judged: Column) -> Column:
        return F.struct(start.alias("start"), kind.alias("kind"), (start + F.length(piece)).alias("end"), strict.alias("strict"), judged.alias("features"))

    def strict(kind: int, region: Column) -> Column:
        hits = F.filter(pieces(region["piece"], STRICT[kind]), lambda p: _valid(kind, p["piece"]))
        return F.transform(hits, lambda p: span(F.lit(kind), region["start"] + p["start"], p["piece"], F.lit(True), F.lit(None).cast("array<double>")))

    def generous(kind: int, region: Column) -> Column:
        def judged(p: Column) -> Column:
            before = F.right(F.concat(region["before"], F.substring(region["piece"], F.lit(1), p["start"])), F.lit(BEFORE))
            after = F.left(F.concat(F.substring(region["piece"], p["start"] + F.length(p["piece"]) + 1, F.lit(AFTER)), region["after"]), F.lit(AFTER))
            return span(F.lit(kind), region["start"] + p["start"], p["piece"], F.lit(False), features(F.lit(kind), p["piece"], before, after))

        return F.transform(pieces(region["piece"], PROPOSED[kind]), judged)

    def spelled(region: Column) -> Column:
        kind = F.when(region["piece"].contains(":"), IP).otherwise(EMAIL)
        return span(kind, region["start"], region["piece"], F.lit(False), features(kind, region["piece"], region["before"], region["after"]))

    numbers = F.transform(pieces(text, NUMBERS), lambda r: F.concat(*[strict(k, r) for k in (IP, CARD, PHONE)], *[generous(k, r) for k in PROPOSED]))
    mails = F.transform(pieces(text, MAILS), lambda r: strict(EMAIL, r))
    return F.array_sort(F.concat(F.flatten(numbers), F.flatten(mails), F.transform(pieces(text, SPELLED), spelled)))


def _examples(sample: DataFrame) -> DataFrame:
    """Texts with one made span each, between words of the sampled texts: (kind, label, text, start, end)."""
    hashed = F.sha2(F.concat_ws(":", "id", "way"), 256)
    digit = F.translate(hashed, "abcdef", "012345")
    d = lambda start, n: F.substring("digits", start, n)
    octet = lambda start: (F.conv(F.substring("hashed", start, 2), 16, 10)).cast("string")
    card = _let(d(1, 15), lambda x: F.concat(x, F.filter(F.transform(F.sequence(F.lit(0), F.lit(9)), lambda c: c.cast("string")), lambda c: F.call_function("luhn_check", F.concat(x, c)))[0]))
    grouped = lambda text, mark: F.concat_ws(mark, *[F.substring(text, k, 4) for k in (1, 5, 9, 13)])
    word = F.coalesce(F.regexp_extract("text", r"([A-Za-z]{3,12})", 1), F.lit(""))
    name = F.when(word == "", "name").otherwise(F.lower(word))
    clock = F.date_format(F.timestamp_seconds(F.lit(1_000_000_000) + d(1, 8).cast("long")), "yyyy-MM-dd HH:mm:ss")
    ways = [
        (PHONE, 1, F.concat(F.lit("+"), d(1, 1), F.lit(" ("), d(2, 3), F.lit(") "), d(5, 3), F.lit("-"), d(8, 4))),
        (PHONE, 1, F.concat(F.lit("("), d(2, 3), F.lit(") "), d(5, 3), F.lit("-"), d(8, 4))),
        (PHONE, 1, F.concat_ws("-", d(2, 3), d(5, 3), d(8, 4))),
        (PHONE, 1, F.concat(F.lit("+4"), d(1, 1), F.lit(" "), d(2, 3), F.lit(" "), d(5, 7))),
        (PHONE, 1, F.concat(F.lit("0"), d(2, 3), F.lit(" "), d(5, 3), F.lit(" "), d(8, 4))),
        (PHONE, 2, d(1, 10)),
        (PHONE, 0, d(1, 10)),
        (PHONE, 0, d(1, 12)),
        (PHONE, 0, clock),
        (PHONE, 0, F.regexp_replace(clock, "[^0-9]", "")),
        (PHONE, 0, F.concat(F.lit("978-"), d(1, 1), F.lit("-"), d(2, 3), F.lit("-"), d(5, 5), F.lit("-"), d(10, 1))),
        (PHONE, 0, F.concat_ws(" ", d(1, 3), d(4, 3), d(7, 3))),
        (PHONE, 0, F.concat(d(1, 4), F.lit("."), d(5, 7))),
        (CARD, 1, grouped(card, ".")),
        (CARD, 1, F.concat(card, F.lit(" "), d(20, 16))),
        (CARD, 1, F.concat(d(20, 5), F.lit(" "), grouped(card, " "))),
        (CARD, 0, d(1, 16)),
        (CARD, 0, grouped(F.col("digits"), " ")),
        (CARD, 0, F.concat(F.lit("x"), card, F.lit("y"))),
        (IP, 1, F.concat_ws(".", *[octet(k) for k in (1, 3, 5, 7)])),
        (IP, 1, F.regexp_replace(F.substring("hashed", 1, 32), "(.{4})(?!$)", "$1:")),
        (IP, 0, F.concat(F.lit("v"), F.concat_ws(".", *[d(k, 1) for k in (1, 2, 3, 4)]))),
        (IP, 0, F.concat_ws(".", d(1, 2), d(3, 2), d(5, 2), d(7, 2), d(9, 2))),
        (IP, 0, F.substring(clock, 12, 8)),
        (IP, 0, F.regexp_replace(F.substring("hashed", 1, 12), "(.{2})(?!$)", "$1:")),
        (EMAIL, 1, F.concat(name, d(1, 2), F.lit(" [at] mail"), d(3, 1), F.lit(" [dot] com"))),
        (EMAIL, 1, F.concat(name, F.lit(" [at] "), name, F.lit(" [dot] com"))),
        (EMAIL, 1, F.concat(name, F.lit("."), name, F.lit("(at)example.org"))),
        (EMAIL, 1, F.concat(name, F.lit(" at example dot net"))),
        (EMAIL, 0, F.concat(name, F.lit(" at "), name, F.lit("."), name)),
        (EMAIL, 0, F.concat(F.lit("at "), name, F.lit(" at noon dot dot"))),
    ]
    announced = {EMAIL: "e-mail: ", IP: "IP address ", CARD: "credit card ", PHONE: "phone: "}
    made = sample.select("id", "text", F.explode(F.sequence(F.lit(0), F.lit(len(ways) - 1))).alias("way")).withColumn("hashed", hashed).withColumn("digits", digit)
    pick = lambda part: F.element_at(F.array(*[part(*w) for w in ways]), F.col("way") + 1)
    # Label 2 is for forms that only a word before them tells from harmless ones.
    made = made.select("id", "text", "hashed", pick(lambda k, _, w: F.lit(k)).alias("kind"), pick(lambda _, label, w: F.lit(label)).alias("label"), pick(lambda k, _, w: w).alias("made"))
    hinted = (F.col("label") == 2) | ((F.col("label") == 1) & (F.substring("hashed", 60, 1) < "5"))
    hint = F.when(hinted, F.element_at(F.array(*[F.lit(announced[k]) for k in range(4)]), F.col("kind") + 1)).otherwise("")
    left = F.concat(F.regexp_replace(F.substring("text", 1, 60), r"[0-9@]", ""), F.lit(" "), hint)
    return made.select(
        "kind",
        F.least("label", F.lit(1)).alias("label"),
        F.concat(left, "made", F.lit(" "), F.regexp_replace(F.substring("text", 61, 30), r"[0-9@]", "")).alias("text"),
        F.length(left).alias("start"),
        (F.length(left) + F.length("made")).alias("end"),
    )


def _score(model: GBTClassificationModel, seen: Column) -> Column:
    """The model's probability as a column expression over the list of features."""

    def branch(node) -> Column:
        if node.subtreeDepth() == 0:
            return F.lit(node.prediction())
        split = node.split()
        return F.when(seen[split.featureIndex()] <= split.threshold(), branch(node.leftChild())).otherwise(branch(node.rightChild()))

    margin = sum((F.lit(float(w)) * branch(tree._java_obj.rootNode()) for tree, w in zip(model.trees, model.treeWeights)), F.lit(0.0))
    return 1 / (1 + F.exp(-2 * margin))


class PersonalDataFinder:
    """Trained trees with a threshold for each kind; without a model only strict matches are found."""

    def __init__(self, model: GBTClassificationModel | None, thresholds: dict[int, float]):
        self.model, self.thresholds = model, thresholds

    def spans(self, text: Column) -> Column:
        """Array of (start, kind, end, strict) in order of start, then kind.

        Strict matches always stay. A proposal stays if its score reaches the
        threshold of its kind, no strict match overlaps it, and no other
        proposal that overlaps it scores higher (of equal ones the first stays).
        """
        limit = F.array(*[F.lit(self.thresholds.get(k, 2.0)) for k in range(4)])
        score = lambda p: F.when(p["strict"], 2.0).otherwise(_score(self.model, p["features"]) if self.model else 0.0)
        scored = F.transform(proposals(text), lambda p: F.struct(*[p[c].alias(c) for c in ("start", "kind", "end", "strict")], score(p).alias("score")))
        likely = F.filter(scored, lambda p: p["strict"] | (p["score"] >= limit[p["kind"]]))

        def beaten(all_: Column, p: Column, i: Column) -> Column:
            first = F.greatest(i - NEIGHBOURS, F.lit(0))
            near = F.transform(F.slice(all_, first + 1, F.lit(2 * NEIGHBOURS + 1)), lambda q, j: F.struct(q.alias("q"), (first + j).alias("at")))
            return F.exists(near, lambda n: (n["q"]["start"] < p["end"]) & (n["q"]["end"] > p["start"]) & ((n["q"]["score"] > p["score"]) | ((n["q"]["score"] == p["score"]) & (n["at"] < i))))

        return _let(likely, lambda all_: F.filter(all_, lambda p, i: p["strict"] | ~beaten(all_, p, i)))


def train_finder(docs: DataFrame, sample_rows: int = 150, trees: int = 20, precision: float = 0.98, id_column: str = "doc_id") -> PersonalDataFinder:
    """Learn from examples set into at most ``sample_rows`` texts, about thirty in each.

    A third of them sets the thresholds: for each kind the lowest one at which
    ``precision`` of the examples above it are personal data.
    """
    rows = docs.select(F.col(id_column).cast("string").alias("id"), F.left(F.coalesce("text", F.lit("")), F.lit(200)).alias("text"))
    sample = rows.orderBy(F.xxhash64("id", "text"), "id", "text").limit(sample_rows)
    made = _examples(sample).withColumn("p", F.explode(proposals(F.col("text"))))
    inside = (F.col("p.start") >= F.col("start")) & (F.col("p.end") <= F.col("end")) & (F.col("p.kind") == F.col("kind")) & ~F.col("p.strict")
    # Beside a made card number stand others that lack its check digit.
    right = F.when((F.col("kind") != CARD) | (F.col("p.features")[LUHN] == 1), F.col("label")).otherwise(0)
    examples = staged(made.where(inside).select("kind", right.cast("double").alias("label"), F.col("p.features").alias("seen"), F.pmod(F.xxhash64("text"), F.lit(3)).alias("fold")), "personal-data-examples")
    if examples.isEmpty():
        return PersonalDataFinder(None, {})
    learned = examples.where("fold > 0").select("label", array_to_vector("seen").alias("features"))
    model = GBTClassifier(maxIter=trees, maxDepth=4, seed=1).fit(learned)
    held = examples.where("fold = 0").select("kind", "label", F.round(_score(model, F.col("seen")), 2).alias("score"))
    counts = held.groupBy("kind", "score").agg(F.sum("label").alias("right"), F.count("*").alias("n")).orderBy("kind", F.desc("score")).collect()  # at most 404 rows
    thresholds: dict[int, float] = {}
    for kind in range(4):
        right = total = 0
        for r in counts:
            if r["kind"] == kind:
                right, total = right + r["right"], total + r["n"]
                if r["score"] >= 0.5 and right >= precision * total:
                    thresholds[kind] = r["score"] - 0.005
    return PersonalDataFinder(model, thresholds)


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by the name of its kind in angle brackets; of overlapping ones the first names them all."""
    names = F.array(*[F.lit(f"<{kind}>") for kind in KINDS])
    reached = lambda spans, i: F.coalesce(F.array_max(F.transform(F.slice(spans, F.greatest(i - NEIGHBOURS, F.lit(0)) + 1, F.least(i, F.lit(NEIGHBOURS))), lambda s: s["end"])), F.lit(0))

    def written(spans: Column) -> Column:
        parts = F.transform(
            spans,
            lambda s, i: _let(reached(spans, i), lambda past: F.when(s["start"] >= past, F.concat(F.substring(text, past + 1, s["start"] - past), F.get(names, s["kind"]))).otherwise("")),
        )
        return F.concat(F.array_join(parts, ""), F.substring(text, F.coalesce(F.array_max(F.transform(spans, lambda s: s["end"])), F.lit(0)) + 1, F.length(text)))

    return _let(spans, written)


def _listed(spans: Column) -> Column:
    """Spans as comma-joined kind:start:end."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def personal_data_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spans of personal data in every document; counts and digest cover the strict matches."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    finder = train_finder(docs)
    found = docs.select("doc_id", finder.spans(F.coalesce("text", F.lit(""))).alias("found"))
    # Staged so that the searches run once, though many columns come from them.
    found = staged(found, "personal-data")
    strict = F.filter("found", lambda s: s["strict"])
    number = lambda k: F.size(F.filter(strict, lambda s: s["kind"] == k)).cast("long")
    counts = [number(k).alias(f"n_{name}") for k, name in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(_listed(strict), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"))
