"""Personal data in texts: strict patterns, and boosted trees over looser candidates.

Strict patterns find e-mail addresses, IPv4 addresses, payment card numbers that
pass the Luhn check, and international phone numbers; their matches always count.

Beyond those, generators propose overlapping candidates: e-mail and IP addresses
with the signs spelled out or in brackets, card numbers by their usual groups,
telephone numbers by theirs, and every longer number written in groups. So a number
is found although another one follows a space later. Gradient-boosted trees judge
the candidates of every kind by the lengths of their last groups and by the word
before. They learn from the corpus itself: plainly written addresses, numbers in
card groups that pass the Luhn check and telephone numbers with a plus are known
examples, all others are unlabelled. What makes an example known is hidden from the
trees, so they recognise the rest by format. As unlabelled candidates may well be
personal data, they do not count as errors: per kind, the score from which candidates
become redactions is the one that finds ``RECALL`` of the known examples in the texts
left out of training. Cards must also pass the Luhn check. Where a corpus has no known
example of a kind, all its spelled-out addresses count and none of its telephone numbers.

Format and context are small categories, so candidates are counted per
combination: the trees see the whole corpus as at most a few thousand weighted
rows, and their decisions come back as a list of accepted combinations. Everything
runs in Spark's own functions and the texts are never moved.

Spans are code points, the end exclusive. Defined results for odd input: a null or
empty text has no spans; null and repeated identifiers are carried along; an
empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hypotheca.sources.sinks import materialize
from hypotheca.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
EMAIL, IP, CARD, PHONE = range(4)
# Each begins only where its leftmost match can, and never gives characters back, so time is linear in the text.
PATTERNS = {
    EMAIL: r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    IP: r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    CARD: r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++",
    PHONE: r"\+[0-9][\x20().0-9-]+[0-9]",
}
DOT = r"(?:\.|\x20?[(\[](?:dot|DOT|\.)[)\]]\x20?)"
LOOSE_EMAIL = (r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++(?:@|\x20?[(\[](?:at|AT|@)[)\]]\x20?)[A-Za-z0-9-]++"
               rf"(?:{DOT}[A-Za-z0-9-]++)++")
LOOSE_IP = rf"(?<![0-9])[0-9]{{1,3}}(?:{DOT}[0-9]{{1,3}}){{3}}(?![0-9])"
GROUPED_CARD = (r"(?<![0-9])(?:[0-9]{4}(?:[\x20.-]?[0-9]{4}){3}|3[47][0-9]{2}[\x20.-]?[0-9]{6}[\x20.-]?[0-9]{5})(?![0-9])")
GROUPED_PHONE = (r"(?<![A-Za-z0-9])(?:\+?[0-9]{1,3}[\x20.-]?)?(?:\([0-9]{2,4}\)|[0-9]{2,4})[\x20.-]{0,2}[0-9]{3,4}[\x20.-]?[0-9]{4}"
                 r"(?![A-Za-z0-9])")
LONG_NUMBER = r"(?:\+|(?<![A-Za-z0-9+]))[0-9](?:[\x20().-]{0,2}[0-9]){6,}+(?![A-Za-z0-9])"
CONTEXT = {"phone": 1, "call": 1, "tel": 1, "mobile": 1, "fax": 1, "card": 2, "visa": 2, "account": 2, "ip": 3, "host": 3, "server": 3}
FEATURES = ["kind", "third_last", "second_last", "last", "context"]
SIZES = 21  # categories of each feature, at most
RECALL = 0.98
LEFT_OUT_OF = 5  # one text in so many sets the limits instead of training the trees
TREES, DEPTH = 8, 4
BLOCK = 256  # matches summed at once


def _running_sum(values: Column, start: Column) -> Column:
    begin = F.struct(start.cast("int").alias("at"), F.array().cast("array<int>").alias("sums"))
    step = lambda a, x: F.struct((a["at"] + x).alias("at"), F.concat(a["sums"], F.array(a["at"] + x)).alias("sums"))
    return F.aggregate(values, begin, step, lambda a: a["sums"])


def _ends(lengths: Column) -> Column:
    """Running sum in blocks, so that texts with very many matches stay quick."""
    blocks = F.transform(F.sequence(F.lit(0), F.size(lengths), F.lit(BLOCK)), lambda i: F.slice(lengths, i + 1, BLOCK))
    total = lambda block: F.aggregate(block, F.lit(0), lambda a, x: a + x)
    before = _running_sum(F.transform(blocks, total), F.lit(0))
    return F.flatten(F.transform(blocks, lambda block, i: _running_sum(block, F.when(i == 0, 0).otherwise(F.get(before, i - 1)))))


def matches(text: Column, pattern: str) -> Column:
    """Every match as (start, end, found, before): its span, its text, and the text since the match before."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    with_gaps = F.zip_with(F.slice(gaps, 1, F.size(found)), found, lambda gap, match: F.struct(
        F.right(gap, F.lit(24)).alias("before"), match.alias("found"), F.length(match).alias("length"),
        (F.length(gap) + F.length(match)).alias("step")))
    ends = _ends(F.transform(with_gaps, lambda m: m["step"]))
    spans = F.zip_with(with_gaps, ends, lambda m, end: F.struct(
        (end - m["length"]).alias("start"), end.alias("end"), m["found"].alias("found"), m["before"].alias("before")))
    return F.when(text.rlike(pattern), spans)


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    def value(c: Column, i: Column) -> Column:
        doubled = c.cast("int") * (i % 2 + 1)
        return doubled - F.when(doubled > 9, 9).otherwise(0)
    ones = F.transform(F.split(F.reverse(digits), ""), value)
    return F.aggregate(ones, F.lit(0), lambda a, x: a + x) % 10 == 0


def _is_ip(found: Column) -> Column:
    return F.forall(F.split(found, r"\."), lambda part: part.rlike("^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"))


def _is_card(found: Column) -> Column:
    digits = _digits(found)
    return F.length(digits).between(12, 19) & luhn(digits)


def _is_phone(found: Column) -> Column:
    return F.length(_digits(found)).between(9, 15)


CHECKS = {EMAIL: lambda found: F.lit(True), IP: _is_ip, CARD: _is_card, PHONE: _is_phone}


def _span(kind: Column, match: Column) -> Column:
    return F.struct(match["start"].alias("start"), kind.alias("kind"), match["end"].alias("end"))


def strict_spans(text: Column, kind: int) -> Column:
    passed = F.filter(matches(text, PATTERNS[kind]), lambda m: CHECKS[kind](m["found"]))
    return F.coalesce(F.transform(passed, lambda m: _span(F.lit(kind), m)), F.array())


def _cell(kind: int, match: Column) -> Column:
    """One number for a candidate's combination of ``FEATURES``. A country code in front and
    the way in which signs are written do not change it."""
    if kind == EMAIL:
        plain = F.regexp_replace(match["found"], r"\x20?[(\[](?:at|AT|@|dot|DOT|\.)[)\]]\x20?", ".")
        groups = F.transform(F.split(plain, "[.@]"), lambda g: F.ceil(F.length(g) / 4).cast("int"))
    else:
        groups = F.transform(F.regexp_extract_all(match["found"], F.lit("[0-9]+"), F.lit(0)), F.length)
    length = lambda i: F.least(F.coalesce(F.get(F.reverse(groups), F.lit(i)), F.lit(0)), F.lit(SIZES - 1))
    word = F.regexp_extract(F.lower(match["before"]), r"([a-z]+)[^a-z]*$", 1)
    context = F.lit(0)
    for known, category in CONTEXT.items():
        context = F.when(word == known, category).otherwise(context)
    cell = F.lit(kind)
    for category in (length(2), length(1), length(0), context):
        cell = cell * SIZES + category
    return cell


def candidates(text: Column) -> Column:
    """Overlapping candidates of every kind as (kind, start, end, cell, known, open): whether each
    is a known example, and whether the trees may add it."""
    def proposed(kind: int, pattern: str, passed, known, open_to_trees) -> Column:
        found = F.filter(F.coalesce(matches(text, pattern), F.array()), lambda m: passed(m["found"]))
        return F.transform(found, lambda m: F.struct(
            F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end"), _cell(kind, m).alias("cell"),
            known(m["found"]).alias("known"), open_to_trees(m["found"]).alias("open")))

    spelled = lambda found: found.rlike(r"[(\[]")
    written = lambda found: ~spelled(found)
    always = lambda found: F.lit(True)
    valid_ip = lambda found: _is_ip(F.regexp_replace(found, "[^0-9]+", "."))
    phone = lambda found: _is_phone(found) & ~found.rlike(r"^[0-9]+(\.[0-9]+){3}$")
    with_plus = lambda found: found.startswith("+")
    return F.concat(proposed(EMAIL, LOOSE_EMAIL, always, written, spelled), proposed(IP, LOOSE_IP, valid_ip, written, spelled),
                    proposed(CARD, GROUPED_CARD, always, _is_card, _is_card),
                    proposed(PHONE, GROUPED_PHONE, phone, with_plus, always), proposed(PHONE, LONG_NUMBER, phone, with_plus, always))


def accepted_cells(docs: DataFrame) -> list[int]:
    """Fit the trees on the whole corpus; the combinations that count as personal data."""
    text = F.coalesce("text", F.lit(""))
    found = docs.select((F.pmod(F.xxhash64(text), F.lit(LEFT_OUT_OF)) == 0).alias("left_out"), F.explode(candidates(text)).alias("c"))
    counts = materialize(found.groupBy("left_out", "c.cell", F.col("c.known").cast("int").alias("label"))
                         .agg(F.count(F.lit(1)).cast("double").alias("n")).coalesce(1), "candidate_counts")
    parts = {name: F.floor(F.col("cell") / SIZES ** i) % SIZES for i, name in enumerate(reversed(FEATURES))}
    table = VectorAssembler(inputCols=FEATURES, outputCol="x").transform(counts.withColumns(parts))
    training = table.where(~F.col("left_out"))
    if training.select("label").distinct().count() == 2:
        trees = GBTClassifier(featuresCol="x", labelCol="label", weightCol="n", maxIter=TREES, maxDepth=DEPTH, seed=3).fit(training)
        table = trees.transform(table).withColumn("score", vector_to_array("probability")[1])
    else:
        table = table.withColumn("score", F.lit(0.0))
    known = F.col("n") * F.col("label")
    scored = (table.groupBy("kind", "cell").agg(F.first("score").alias("score"), F.sum(known).alias("known"),
                                                F.sum(F.when(F.col("left_out"), known).otherwise(0.0)).alias("unseen"))
              .orderBy(F.desc("score"), "cell").collect())
    accepted = []
    for kind in range(len(KINDS)):
        rows = [row for row in scored if row["kind"] == kind]
        limit = score_limit([(row["score"], row["unseen"]) for row in rows]) or score_limit([(row["score"], row["known"]) for row in rows])
        if limit is None and kind in (EMAIL, IP):
            limit = 0.0
        accepted += [row["cell"] for row in rows if limit is not None and row["score"] >= limit]
    return accepted


def score_limit(rows: list[tuple[float, float]]) -> float | None:
    """The score that ``RECALL`` of the known examples reach, from scores in falling order
    and the examples at each; None without examples."""
    wanted, found = RECALL * sum(known for _, known in rows), 0.0
    for score, known in rows:
        found += known
        if found and found >= wanted:
            return score
    return None


def _joined(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Counts per kind, a digest of the strict spans, and all spans."""
    cells = accepted_cells(docs)
    text = F.coalesce("text", F.lit(""))
    found = docs.select("doc_id", text.alias("text"))
    found = found.select("doc_id", "text", *[strict_spans(F.col("text"), k).alias(name) for k, name in enumerate(KINDS)])
    found = found.withColumn("base", F.array_sort(F.concat(*KINDS)))
    accepted = F.filter(candidates(F.col("text")), lambda c: c["open"] & c["cell"].isin(cells))
    more = F.transform(accepted, lambda c: _span(c["kind"], c))
    found = found.withColumn("spans", F.array_sort(F.array_distinct(F.concat("base", more))))
    return found.select("doc_id", *[F.size(name).cast("bigint").alias(f"n_{name}") for name in KINDS],
                        F.sha2(_joined(F.col("base")), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"))


def personal_data_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find personal data in every stored document."""
    return find_personal_data(read_table(spark, data_dir, "documents"))
