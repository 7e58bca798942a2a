"""Personal data in texts: strict patterns, and generators judged by boosted trees.

Strict patterns with checks find e-mail addresses, IP addresses, card and phone
numbers.  Looser generators propose further spans, overlapping ones too; gradient
boosted trees score each by its format and the words before it, and a calibrated
threshold per kind decides.  Everything runs on built-in functions and MLlib.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.pipeline import Pipeline
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotab.llm.text import table, whole_text, written

# Possessive quantifiers keep the time linear on long runs.  Within a run of
# address characters a match can only begin at the run's start or where the last one ended.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

# Spans that may be personal: numbers in groups, and long strings that hold a digit.
GENERATORS = {
    "number": r"(?<![A-Za-z0-9])[0-9(][0-9() ./-]{6,30}[0-9](?![A-Za-z0-9])",
    "secret": r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{16,}+",
}

# Words that tell of personal data when they stand near before a span.
KEYWORDS = {
    "number": r"(?i)(?<![a-z])(phone|tel|call|mobile|fax|ssn|account|iban|passport)(?![a-z])",
    "secret": r"(?i)(?<![a-z])(token|secret|passw(or)?d|(api|access).?key|auth|bearer)(?![a-z])",
}
CONTEXT = 24
FEATURES = ["length", "digits", "letters", "marks", "upper", "keyword", "quoted", "n_digits", "groups", "first", "last",
            "word", "distinct", "year", "dotted", "hex"]

# Formats of training spans.  # stands for a digit, ~ for a hexadecimal one, ^ for a capital or
# digit and * for any letter or digit.  The first group is personal wherever it stands, the
# second only after a keyword, the third never.
FORMATS = {
    "always": [
        "###-##-####", "(###) ###-####", "###-###-####", "### ### ####", "AKIA" + 16 * "^", "ghp_" + 36 * "*",
        "github_pat_" + 22 * "*" + "_" + 59 * "*", "sk_live_" + 24 * "*", "AIza" + 35 * "*", "glpat-" + 20 * "*", 32 * "*", 64 * "*",
    ],
    "keyword": ["########", "##########", "############", "### ### ###", "#### #### ##", 32 * "~", 40 * "~", 64 * "~",
                "~~~~~~~~-~~~~-4~~~-a~~~-~~~~~~~~~~~~"],
    "never": [
        "20##-0#-1#", "1#/0#/19##", "1#.0#.20##", "#.###.###", "# ### ###", "## ### ###", "19##-19##", "18## / 19##", "978-#-##-######-#",
        "20##-0#-1# 1#", "release-notes-20##", "release-notes-~~~~~~~~", "chapter_##_section_##", "version-#-##-#-final",
        "IMG_20######_######", 24 * "#", 90 * "#", 40 * "9", 400 * "9", 30 * "x" + "1", "the-history-of-paper-in-19##", "ISO-####-##-EDITION-#",
    ],
}
# Formats that the trees never learn from; the thresholds are set on them.
OTHER_FORMATS = {
    "always": ["###.###.####", "(0##) ###-####", "ASIA" + 16 * "^", "npm_" + 36 * "*", "hf_" + 34 * "*", 48 * "*"],
    "keyword": ["#########", "###########", "### #### ###", 48 * "~", 56 * "~"],
    "never": ["0#-1#-20##", "#/1#/20##", "### ### ### ###", "20## - 20##", "annual-report-20##-final", "thread_safe_queue_v#", 200 * "7",
              "DSC_########_edited"],
}
TELLING = {
    "number": ["phone ", "call ", "account: ", "ssn is ", "my mobile number is ", "passport no. "],
    "secret": ['token = "', "api_key: ", "password=", "the secret is ", "bearer ", "auth with "],
}
PLAIN = ["total ", "in ", "page ", "the ", "file ", "see ", "commit ", "build: ", "id=", 'name = "', "from ", "about "]

# Generated training spans, and the share of true spans a threshold must keep to in the calibration part.
TRAINING_SPANS = 8000
PRECISION = 0.98


def places(df: DataFrame, text: str, name: str, pattern: str) -> DataFrame:
    """``df`` with column ``name``: start, stop (code points) and surface of each match of ``pattern``.

    The text between matches comes from splitting by the same pattern, so the
    places are running sums of lengths.
    """
    hits, gaps = f"_{name}_hits", f"_{name}_gaps"
    df = df.withColumn(hits, F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))
    df = df.withColumn(gaps, F.when(F.size(hits) > 0, F.transform(F.split(text, pattern, -1), F.char_length)))
    empty = F.array().cast("array<struct<start:int,stop:int,surface:string>>")

    def step(acc: Column, hit: Column) -> Column:
        start = acc["at"] + F.get(F.col(gaps), F.size(acc["found"]))
        stop = start + F.char_length(hit)
        span = F.struct(start.alias("start"), stop.alias("stop"), hit.alias("surface"))
        return F.struct(stop.alias("at"), F.concat(acc["found"], F.array(span)).alias("found"))

    found = F.aggregate(hits, F.struct(F.lit(0).alias("at"), empty.alias("found")), step, lambda acc: acc["found"])
    return df.withColumn(name, F.when(F.size(hits) > 0, found).otherwise(empty)).drop(hits, gaps)


def _luhn(digits: Column) -> Column:
    each = F.transform(F.split(F.reverse(digits), ""), lambda c, i: F.struct(c.try_cast("int").alias("d"), i.alias("i")))
    doubled = F.transform(each, lambda x: F.when(x["i"] % 2 == 0, x["d"]).otherwise(2 * x["d"] - F.when(x["d"] > 4, 9).otherwise(0)))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + F.coalesce(d, F.lit(0))) % 10 == 0


def valid(kind: str, surface: Column) -> Column:
    """The check that a match of a strict pattern must pass."""
    digits = F.regexp_replace(surface, "[^0-9]", "")
    if kind == "ip":
        parts = F.transform(F.split(surface, r"\."), lambda p: F.ltrim(p, F.lit("0")))
        return F.forall(parts, lambda p: (F.length(p) < 3) | ((F.length(p) == 3) & (p <= "255")))
    if kind == "card":
        return F.when(F.length(digits).between(13, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _checked(kind: str) -> Column:
    """The spans in column ``kind`` that pass its check."""
    return F.filter(kind, lambda s: valid(kind, s["surface"]))


def _tagged(kind: str) -> Column:
    """The spans in column ``kind`` with the kind's name and its place among the strict kinds."""
    order = list(STRICT).index(kind)
    return F.transform(kind, lambda s: F.struct(
        F.lit(order).alias("order"), s["start"].alias("start"), s["stop"].alias("stop"), F.lit(kind).alias("kind")
    ))


def candidates(df: DataFrame, text: str) -> DataFrame:
    """``df`` with ``proposed``: every span of the generators with its kind and the text before it."""
    for kind, pattern in GENERATORS.items():
        df = places(df, text, f"_{kind}", pattern)

    def described(kind: str) -> Column:
        return F.transform(f"_{kind}", lambda s: F.struct(
            F.lit(kind).alias("kind"), s["start"].alias("start"), s["stop"].alias("stop"), s["surface"].alias("surface"),
            F.substring(F.col(text), F.greatest(s["start"] - CONTEXT, F.lit(0)) + 1, F.least(s["start"], F.lit(CONTEXT))).alias("before"),
        ))

    return df.withColumn("proposed", F.concat(*map(described, GENERATORS))).drop(*(f"_{kind}" for kind in GENERATORS))


def with_features(spans: DataFrame) -> DataFrame:
    """Format and context of each span (kind, surface, before) as numbers."""
    length = F.char_length("surface")

    def share(pattern: str) -> Column:
        return F.char_length(F.regexp_replace("surface", pattern, "")) / length

    keyword = F.lit(False)
    for kind, pattern in KEYWORDS.items():
        keyword = keyword | ((F.col("kind") == kind) & F.col("before").rlike(pattern))

    def lengths(pattern: str) -> Column:
        return F.transform(F.regexp_extract_all("surface", F.lit(pattern), F.lit(0)), F.char_length)

    spans = spans.withColumns({"_groups": lengths("[0-9]+"), "_words": lengths("[a-z]+")})
    features = {
        "length": length, "digits": share("[^0-9]"), "letters": share("[^A-Za-z]"),
        "marks": share("[A-Za-z0-9]"), "upper": share("[^A-Z]"), "keyword": keyword,
        "quoted": F.col("before").rlike("[\"'=:]\\s*$"),
        "n_digits": F.aggregate("_groups", F.lit(0), lambda total, n: total + n),
        "groups": F.size("_groups"), "first": F.get("_groups", F.lit(0)), "last": F.get("_groups", F.size("_groups") - 1),
        "word": F.coalesce(F.array_max("_words"), F.lit(0)), "distinct": F.size(F.array_distinct(F.split("surface", ""))),
        "year": F.col("surface").rlike("(?<![0-9])(19|20)[0-9]{2}(?![0-9])"), "dotted": F.col("surface").rlike("[./]"),
        "hex": F.col("surface").rlike("^[0-9a-f-]++$"),
    }
    return spans.withColumns({name: value.cast("double") for name, value in features.items()}).drop("_groups", "_words")


def training_spans(spark: SparkSession, rows: int = TRAINING_SPANS) -> DataFrame:
    """Generated sentences with one span each: id, text, value (the span), personal, other.

    No labelled personal data comes with a corpus, so the trees learn from made-up
    numbers and keys of many formats, with and without telling words before them,
    and from look-alikes (sums, dates, file names, versions) in the same places.
    ``other`` marks the formats that are kept for setting the thresholds.
    """
    def random(n: int | Column) -> Column:
        return F.pmod(F.xxhash64("id", F.lit(n) if isinstance(n, int) else n), F.lit(1 << 30)).cast("int")

    def pick(options: list[str], n: int) -> Column:
        return F.get(F.array(*map(F.lit, options)), random(n) % len(options))

    small = "abcdefghijklmnopqrstuvwxyz"
    signs = {"#": "0123456789", "~": "0123456789abcdef", "^": "0123456789" + small.upper(), "*": "0123456789" + small + small.upper()}

    def drawn(sign: Column, n: Column) -> Column:
        value = sign
        for mark, choice in signs.items():
            at = random(n + 100) % len(choice) + 1
            value = F.when(sign == mark, F.substring(F.lit(choice), at, F.lit(1))).otherwise(value)
        return value

    group, told, other = F.get(F.array(*map(F.lit, FORMATS)), random(1) % 3), random(2) % 2 == 0, random(3) % 4 == 0
    form = F.lit(None).cast("string")
    for name in FORMATS:
        form = F.when(F.col("group") == name, F.when(F.col("other"), pick(OTHER_FORMATS[name], 4)).otherwise(pick(FORMATS[name], 4))).otherwise(form)
    df = spark.range(rows).withColumns({"group": group, "told": told, "other": other}).withColumn("form", form)
    number = F.col("form").rlike("^[0-9#() ./-]+$")
    before = F.when(~F.col("told"), pick(PLAIN, 5)).when(number, pick(TELLING["number"], 5)).otherwise(pick(TELLING["secret"], 5))
    df = df.withColumn("value", F.concat_ws("", F.transform(F.split("form", ""), drawn)))
    personal = (F.col("group") == "always") | ((F.col("group") == "keyword") & F.col("told"))
    return df.select("id", F.concat(F.lit("and "), before, "value", F.lit(" of it")).alias("text"), "value", personal.cast("int").alias("personal"), "other")


def train(spark: SparkSession) -> tuple[PipelineModel, dict[str, float]]:
    """Boosted trees on generated spans, and per kind the lowest score at which few others pass."""
    # Written first, so that the random parts are drawn once.
    texts = written(training_spans(spark), "pii-texts")
    spans = candidates(texts, "text").select("personal", "other", "value", F.explode("proposed").alias("s")).where("s.surface = value")
    spans = written(with_features(spans.select("personal", "other", "s.*")), "pii-training")
    trees = GBTClassifier(labelCol="personal", featuresCol="features", maxIter=10, maxDepth=5, stepSize=0.3, seed=7)
    model = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), trees]).fit(spans.where("not other"))
    scored = score(model, spans.where("other")).groupBy("kind", F.round("score", 2).alias("score"))
    steps = scored.agg(F.sum("personal").alias("right"), F.count("*").alias("n")).orderBy("kind", F.desc("score")).collect()
    limits = {}
    for kind in GENERATORS:
        right = n = 0
        for row in (r for r in steps if r["kind"] == kind):
            right, n = right + row["right"], n + row["n"]
            if right >= PRECISION * n:
                limits[kind] = max(row["score"] - 0.005, 0.5)
    return model, limits


def score(model: PipelineModel, spans: DataFrame) -> DataFrame:
    return model.transform(spans).withColumn("score", vector_to_array("probability")[1])


def _joined(spans: Column) -> Column:
    """Spans (order, start, stop, kind) as kind:start:stop, in order and comma-joined."""
    text = F.transform(F.sort_array(spans), lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["stop"].cast("string")))
    return F.concat_ws(",", text)


def find_personal(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Personal data of every row: id, counts of the strict kinds, base_sha256 and spans.

    ``spans`` joins kind:start:stop of all spans, strict ones first; places are
    code points and the end is exclusive.  ``base_sha256`` is the digest of the
    strict ones alone.  A proposed span that overlaps a strict one is left out,
    as is one that overlaps a proposed span with a higher score.

    Null and empty texts have no spans; rows with the same id and text are
    treated alike; other columns are ignored and an empty table gives an empty result.
    """
    df = docs.select(F.col(id_col).alias("id"), whole_text(text_col).alias("text"))
    for kind, pattern in STRICT.items():
        df = places(df, "text", kind, pattern)
        df = df.withColumn(kind, _checked(kind))
    df = candidates(df.withColumn("base", F.concat(*map(_tagged, STRICT))), "text")
    free = F.filter("proposed", lambda p: ~F.exists("base", lambda b: (b["start"] < p["stop"]) & (p["start"] < b["stop"])))
    counts = [F.size(kind).cast("long").alias(f"n_{kind}") for kind in STRICT]
    found = written(df.select("id", F.xxhash64("text").alias("key"), *counts, "base", free.alias("proposed")), "pii-spans")

    model, limits = train(docs.sparkSession)
    spans = found.select("id", "key", F.explode("proposed").alias("s")).select("id", "key", "s.*").distinct()
    passed = F.lit(False)
    for kind, limit in limits.items():
        passed = passed | ((F.col("kind") == kind) & (F.col("score") >= limit))
    chosen = score(model, with_features(spans)).where(passed)
    order = F.when(F.col("kind") == "number", len(STRICT)).otherwise(len(STRICT) + 1)
    extra = chosen.groupBy("id", "key").agg(F.collect_list(F.struct(order.alias("order"), "start", "stop", "kind", "score")).alias("all"))
    best = F.filter("all", lambda s: ~F.exists("all", lambda o: (o["start"] < s["stop"]) & (s["start"] < o["stop"]) & (
        (o["score"] > s["score"]) | ((o["score"] == s["score"]) & (o["order"] < s["order"])))))
    extra = extra.select("id", "key", F.transform(best, lambda s: F.struct(s["order"], s["start"], s["stop"], s["kind"])).alias("extra"))
    joined = found.alias("f").join(extra.alias("e"), F.col("f.id").eqNullSafe(F.col("e.id")) & (F.col("f.key") == F.col("e.key")), "left")
    every = F.when(F.col("extra").isNull(), F.col("base")).otherwise(F.concat("base", "extra"))
    return joined.select(
        F.col("f.id").alias(id_col), *(f"n_{kind}" for kind in STRICT),
        F.sha2(_joined(F.col("base")).cast("binary"), 256).alias("base_sha256"), _joined(every).alias("spans"),
    )


def document_pii(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    return find_personal(table(spark, folder, "documents"))
