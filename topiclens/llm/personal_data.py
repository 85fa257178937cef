"""Personal data in texts: exact patterns, and boosted trees over looser candidates.

Everything that touches the corpus is a Spark SQL expression on the row that
holds the text: no Python worker, and no shuffle. Patterns find e-mail and IP
addresses, card and phone numbers; their matches always count. Looser
patterns propose further spans, such as national phone numbers and addresses
written with "(at)". Gradient-boosted trees learn from the candidates that a
strict pattern of the same kind confirms, but don't see what makes it match:
the plus sign and country code of a phone number, the "@" of an address. So
they also find candidates that differ from confirmed ones in nothing else.
The trees are compiled to SQL; the probability they ask for is calibrated on
candidates of texts they haven't learned from.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topiclens.plans.inputs import table

# Matches equal those of the plain patterns; possessive quantifiers and the look-behind keep the time linear.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
LOOSE = {
    "email": r"(?i)(?<![a-z0-9._%+-])[a-z0-9._%+-]{1,64}+ ?(?:@|[(\[] ?at ?[)\]]) ?[a-z0-9-]++(?: ?(?:\.|[(\[] ?dot ?[)\]]) ?[a-z0-9-]++)*+",
    "phone": r"(?<![0-9A-Za-z])[+(]?[0-9](?:[ ().-]{0,2}[0-9]){6,18}+",
}
# What a text must hold for a match; a quick look spares most texts the patterns.
NEEDED = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": "[0-9]", "phone": r"\+[0-9]"}
LOOSE_NEEDED = {"email": r"@|[(\[] ?[aA][tT]", "phone": "[0-9]"}
KINDS = list(PATTERNS)
# What tells a strict match from a looser one, and how the trees see it.
HIDDEN = [(r"^\+([0-9]{1,3}[ .-]+)?", ""), (r"(?i) ?[(\[] ?at ?[)\]] ?", "@"), (r"(?i) ?[(\[] ?dot ?[)\]] ?", ".")]
MARK = "\x01"  # set around matches; a text's own are read as another control character

STEP = 256  # parts of a text whose lengths are added up at once
PLACE = 4096  # code points; matches are compared with those in the same stretch of text
CONTEXT = 24  # characters looked at on either side
HELD_OUT = 3  # one text in so many is for calibration
PRECISION = 0.95  # share of confirmed ones among the held-out candidates that are selected
FEATURES = ["length", "digits", "letters", "dots", "dashes", "spaces", "groups", "named", "labelled", "in_word", "sentence_end"]


def _split(text: Column, pattern: str, needed: str) -> Column:
    """The text cut around matches: every second part is one. Texts without ``needed`` have none."""
    return F.when(text.rlike(needed), F.split(F.regexp_replace(text, pattern, MARK + "$0" + MARK), MARK)).otherwise(F.array(text))


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once."""
    return F.transform(F.array(value), use)[0]


def _spans(column: str, kind: str) -> Column:
    """All matches in a column of parts, with their places in code points and the characters around them.

    An aggregate copies what it has gathered at every step, so lengths are
    added up over ``STEP`` parts at a time, and then over these sums.
    """
    parts = F.col(column)
    none = F.array().cast("array<struct<start:int,stop:int,kind:int,match:string,before:string,after:string>>")
    running = lambda values, size: F.aggregate(values, F.array(F.lit(0)), lambda seen, v: F.concat(seen, F.array(F.element_at(seen, -1) + size(v))))
    within = F.transform(F.sequence(F.lit(1), F.size(parts), F.lit(STEP)), lambda at: running(F.slice(parts, at, F.lit(STEP)), F.length))

    def spans(within: Column, before: Column) -> Column:
        def span(i: Column) -> Column:
            step, match = (i / STEP).cast("int"), F.get(parts, i)
            start = F.get(before, step) + F.get(F.get(within, step), i % STEP)
            return F.struct(
                start.alias("start"), (start + F.length(match)).alias("stop"), F.lit(KINDS.index(kind)).alias("kind"), match.alias("match"),
                F.right(F.get(parts, i - 1), F.lit(CONTEXT)).alias("before"), F.substring(F.get(parts, i + 1), 1, CONTEXT).alias("after"),
            )

        return F.transform(F.sequence(F.lit(1), F.size(parts) - 1, F.lit(2)), span)

    found = _let(within, lambda w: _let(running(w, lambda sums: F.element_at(sums, -1)), lambda before: spans(w, before)))
    return F.when(F.size(parts) > 1, found).otherwise(none)


def _valid(kind: str) -> Callable[[Column], Column]:
    """The check that a match of a strict pattern has to pass."""

    def check(span: Column) -> Column:
        match = span["match"]
        digits = F.translate(match, "+ ().-", "")
        if kind == "ip":
            part = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
            return match.rlike(rf"^{part}(\.{part}){{3}}$")
        if kind == "card":
            return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)
        return F.length(digits).between(10, 15) if kind == "phone" else F.lit(True)

    return check


def _of_kind(number: int) -> Callable[[Column], Column]:
    return lambda span: span["kind"] == number


def _with_candidates(docs: DataFrame) -> DataFrame:
    """Add ``base``, the confirmed spans, and ``loose``, the candidates with their features, whether a base span overlaps them (``known``) and whether one of their kind does (``confirmed``)."""
    text = F.translate(F.coalesce("text", F.lit("")), MARK, "\x02")
    # columns of their own, since lambdas would split the text anew for every part
    parts = {f"{k}_parts": _split(text, p, NEEDED[k]) for k, p in PATTERNS.items()} | {f"loose_{k}_parts": _split(text, p, LOOSE_NEEDED[k]) for k, p in LOOSE.items()}
    docs = docs.withColumns(parts)
    docs = docs.withColumn("base", F.concat(*[F.filter(_spans(f"{k}_parts", k), _valid(k)) for k in PATTERNS]))
    # the base spans that reach into each stretch of the text
    stretches = F.sequence(F.lit(0), F.floor(F.length(text) / PLACE).cast("int"))
    within = lambda i: F.filter("base", lambda b: (b["start"] < (i + 1) * PLACE) & (b["stop"] > i * PLACE))
    docs = docs.withColumn("base_near", F.transform(stretches, within))
    loose = F.concat(*[_spans(f"loose_{k}_parts", k) for k in LOOSE])

    def describe(s: Column) -> Column:
        match, before = s["match"], F.lower(s["before"])
        for pattern, plain in HIDDEN:
            match = F.regexp_replace(match, pattern, plain)
        count = lambda pattern: F.regexp_count(match, F.lit(pattern)).cast("double")
        values = [
            F.length(match), count("[0-9]"), count("[A-Za-z]"), count(r"\."), count("-"), count(" "), count("[0-9]+"),
            before.rlike("(phone|tel|call|mobile|fax|mail|contact|card|write|reach)"), before.rlike("[:=] ?$"),
            before.rlike("[a-z0-9_/]$") | s["after"].rlike("^[A-Za-z0-9_/]"), s["after"].rlike(r"^(\s|[.,;]|$)"),
        ]
        named = [v.cast("double").alias(n) for n, v in zip(FEATURES, values, strict=True)]
        meets = lambda b: (b["start"] < s["stop"]) & (b["stop"] > s["start"])
        first, last = (F.floor(s[end] / PLACE).cast("int") for end in ("start", "stop"))
        near = F.slice("base_near", first + 1, last - first + 1)
        known = F.exists(near, lambda spans: F.exists(spans, meets))
        confirmed = F.exists(near, lambda spans: F.exists(spans, lambda b: meets(b) & (b["kind"] == s["kind"])))
        return F.struct(s["start"].alias("start"), s["stop"].alias("stop"), s["kind"].alias("kind"), known.alias("known"), confirmed.alias("confirmed"), *named)

    return docs.withColumn("loose", F.transform(loose, describe)).drop(*parts, "base_near")


def _tree(node, field) -> Column:
    """A fitted regression tree as nested conditions; ``field`` gives a feature's column by its number."""
    if node.subtreeDepth() == 0:
        return F.lit(float(node.prediction()))
    split = node.split()
    left = field(split.featureIndex()) <= float(split.threshold())
    return F.when(left, _tree(node.leftChild(), field)).otherwise(_tree(node.rightChild(), field))


def fit(docs: DataFrame):
    """Boost trees on the candidates of all distinct texts, labelled by whether a strict pattern of their kind confirms them.

    Candidates that look the same to the trees are counted and learned from
    as one row of that weight. Returns a function from a candidate's column
    to whether it is selected; without candidates of both labels none is.
    """
    held_out = (F.pmod(F.xxhash64("text"), F.lit(HELD_OUT)) == 0).alias("held_out")
    texts = docs.select("loose", F.xxhash64("text").alias("hash"), held_out).dropDuplicates(["hash"])
    rows = texts.select("held_out", F.explode("loose").alias("c"))
    rows = rows.select("held_out", "c.kind", F.col("c.confirmed").cast("double").alias("label"), *[f"c.{f}" for f in FEATURES])
    rows = rows.groupBy(rows.columns).agg(F.count("*").alias("n")).persist()
    try:
        learned = rows.where("NOT held_out")
        if learned.select("label").distinct().count() < 2:
            return lambda s: F.lit(False)
        model = GBTClassifier(maxIter=8, maxDepth=3, seed=3, weightCol="n").fit(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(learned))
        trees = [t._java_obj.rootNode() if hasattr(t, "_java_obj") else t._call_java("rootNode") for t in model.trees]

        def probability(field: Callable[[str], Column]) -> Column:
            margin = sum((F.lit(float(w)) * _tree(t, lambda i: field(FEATURES[i])) for w, t in zip(model.treeWeights, trees, strict=True)), F.lit(0.0))
            return 1 / (1 + F.exp(-2 * margin))

        percent = F.floor(100 * probability(F.col)).cast("int").alias("percent")
        levels = rows.where("held_out").groupBy("kind", percent).agg(F.sum(F.col("label") * F.col("n")).alias("confirmed"), F.sum("n").alias("n")).collect()
    finally:
        rows.unpersist()
    least = {kind: _threshold([(r.percent, r.confirmed, r.n) for r in levels if r.kind == kind]) for kind in range(len(KINDS))}

    def selected(s: Column) -> Column:
        needed = F.element_at(F.array(*[F.lit(least[kind]) for kind in range(len(KINDS))]), s["kind"] + 1)
        return 100 * probability(lambda name: s[name]) >= needed

    return selected


def _threshold(levels: list[tuple[int, float, int]]) -> int:
    """The lowest percentage, 50 or more, from which on ``PRECISION`` of the candidates are confirmed; 101 if there is none.

    ``levels`` says for each percentage how many candidates are confirmed, and how many there are.
    """
    least, confirmed, total = 101, 0.0, 0
    for percent, hits, n in sorted(levels, reverse=True):
        confirmed, total = confirmed + hits, total + n
        if percent >= 50 and confirmed >= PRECISION * total:
            least = percent
    return least


def _written(spans: Column) -> Column:
    name = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", name[s["kind"]], s["start"], s["stop"])), ",")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add the counts ``n_<kind>``, ``base_spans`` and ``spans`` to ``docs``, replacing columns of these names.

    Both span columns hold arrays of (start, kind, stop), ends exclusive, in
    code points and in order; ``spans`` has the trees' additions too, which
    never overlap a base span. Null texts count as empty.
    """
    added = [*(f"n_{k}" for k in KINDS), "base_spans", "spans"]
    found = _with_candidates(docs.drop(*added, "base", "base_near", "loose"))
    selected = fit(found)
    place = lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["stop"].alias("stop"))
    more = F.filter("loose", lambda s: ~s["known"] & selected(s))
    for i, kind in enumerate(KINDS):
        found = found.withColumn(f"n_{kind}", F.size(F.filter("base", _of_kind(i))).cast("long"))
    found = found.withColumn("base_spans", F.array_sort(F.transform("base", place)))
    return found.withColumn("spans", F.array_sort(F.concat("base_spans", F.transform(more, place)))).drop("base", "loose")


def find_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts, a digest of the confirmed spans, and all spans."""
    found = find_personal_data(table(spark, data_dir, "documents").select("doc_id", "text"))
    digest = F.sha2(_written(F.col("base_spans")), 256).alias("base_sha256")
    return found.select("doc_id", *(f"n_{k}" for k in KINDS), digest, _written(F.col("spans")).alias("spans"))
