"""Personal data in texts: strict rules, and a learned choice among looser candidates.

Only DataFrame and SQL functions run on the texts. A match's place follows from
the lengths of the matches and gaps before it.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statemood.catalog import table_path
from statemood.llm.texts import kept

KINDS = ["email", "ip", "card", "phone"]
# Each pattern finds the leftmost, longest matches. Possessive loops and looks at
# the character before keep long runs of letters or digits linear.
BASE_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# Loose generators; their candidates may overlap each other and the matches above.
GENERATORS = {
    "numbers": r"[0-9](?:[ ().-]{0,2}[0-9])++",
    "solid": r"[0-9]{10,}+",
    "at": r"(?<![^\s@])[^\s@]++@[^\s@]++",
}
# Candidates that the trees learn from, about; rare kinds may add up to half as many.
MAX_EXAMPLES = 20_000
# Candidates are chosen from the score that this share of known cases reaches.
RECALL = 0.9
CONTEXT = 24


def _digits(text: str) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether up to 19 digits pass the Luhn check."""
    total = F.lit(0)
    for i in range(19):
        digit = F.coalesce(F.try_to_number(F.nullif(F.substring(F.reverse(digits), i + 1, 1), F.lit("")),
                                           F.lit("9")).cast("int"), F.lit(0))
        total = total + (digit if i % 2 == 0 else F.when(digit > 4, 2 * digit - 9).otherwise(2 * digit))
    return total % 10 == 0


def base_valid() -> Column:
    """Whether a match of BASE_PATTERNS counts; failing ones are dropped, not tried again."""
    size = F.length("digits")
    octet = "0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
    return (F.when(F.col("source") == "email", True)
            .when(F.col("source") == "ip", F.col("match").rlike(rf"^{octet}(\.{octet}){{3}}$"))
            .when(F.col("source") == "card", size.between(14, 19) & F.when(size <= 19, luhn(F.col("digits"))))
            .when(F.col("source") == "phone", size.between(10, 15)).otherwise(False))


def matches(docs: DataFrame) -> DataFrame:
    """Every match of every pattern with its place (code points, end exclusive) and surroundings.

    Rows are named by doc_id and text_hash; repeated rows give one set of matches.
    """
    text, found = F.col("text"), []
    for source, pattern in {**BASE_PATTERNS, **GENERATORS}.items():
        may = text.contains("@") if source in ("email", "at") else \
            text.contains("+") if source == "phone" else text.contains(".") if source == "ip" else F.lit(True)
        found.append(F.struct(F.lit(source).alias("source"),
                              F.when(may, F.split(text, pattern, -1)).alias("gaps"),
                              F.when(may, F.regexp_extract_all(text, F.lit(pattern), F.lit(0))).alias("matches")))
    rows = (docs.where(text.contains("@") | text.rlike("[0-9]"))
            .select("doc_id", "text_hash", F.explode(F.array(*found)).alias("f"))
            .where(F.size("f.matches") > 0)
            .select("doc_id", "text_hash", "f.source", F.posexplode(F.arrays_zip("f.gaps", "f.matches")).alias("n", "m"))
            .select("doc_id", "text_hash", "source", "n", F.col("m.matches").alias("match"),
                    F.length("m.gaps").alias("gap"), F.right("m.gaps", F.lit(CONTEXT)).alias("before"),
                    F.left("m.gaps", F.lit(1)).alias("next"))
            .dropDuplicates(["doc_id", "text_hash", "source", "n"]))
    of_text = "partition by doc_id, text_hash, source order by n"
    return (rows.withColumns({
                "end": F.expr(f"sum(gap + coalesce(length(match), 0)) over ({of_text})").cast("long"),
                "after": F.expr(f"lead(next) over ({of_text})")})
            .where("match IS NOT NULL")
            .withColumns({"start": F.col("end") - F.length("match"), "digits": _digits("match")})
            .drop("gap", "next", "n"))


def described(candidates: DataFrame) -> DataFrame:
    """One row for each kind that a candidate's format speaks for, with its features.

    Checksums are no feature: a mistyped card number is still personal. Nor are
    a phone number's plus and country code: national numbers have neither, so
    phone numbers are described by their last ten digits.
    """
    size, match, phone = F.length("digits"), F.col("match"), F.col("kind") == "phone"
    kinds = (F.when(F.col("source") == "at", F.array(F.lit("email")))
             .when(match.rlike(r"^[0-9]{1,3}(\.[0-9]{1,3}){3}$"), F.array(F.lit("ip")))
             .otherwise(F.array_compact(F.array(F.when(size.between(10, 15), "phone"),
                                                F.when(size.between(14, 19), "card")))))
    shown = F.when(phone, F.regexp_extract(match, "(?:[0-9][^0-9]*){9}[0-9]$", 0)).otherwise(match)
    before = F.regexp_replace("before", r"[+(]+$", "")

    def count(pattern: str) -> Column:
        return F.regexp_count(shown, F.lit(pattern))

    flags = {
        "letter_before": F.col("before").rlike(r"[\p{L}_]$"), "letter_after": F.col("after").rlike(r"^[\p{L}_]"),
        "assigned": before.rlike(r"[=:/#\"'] ?[\w\"']*$"),
        "host": match.rlike(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    }
    numbers = {"length": F.least(F.length(shown), F.lit(100)),
               "n_digits": F.when(phone, F.greatest(size, F.lit(11))).otherwise(F.least(size, F.lit(100))),
               "groups": count("[0-9]+"), "dots": count(r"\."), "hyphens": count("-"), "spaces": count(" "),
               "brackets": count(r"[()]"), "kind_no": F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))}
    return (candidates.withColumn("kind", F.explode(kinds))
            .withColumns({k: F.coalesce(v.cast("double"), F.lit(0.0)) for k, v in {**flags, **numbers}.items()}))


FEATURES = ["letter_before", "letter_after", "assigned", "host", "length", "n_digits", "groups", "dots",
            "hyphens", "spaces", "brackets", "kind_no"]


def selected(candidates: DataFrame) -> DataFrame:
    """Candidates that the trees find as likely as known personal data of their kind.

    ``known`` says that a strict rule has matched inside the candidate. Other
    candidates are unlabelled, not clean: the trees learn how known ones look
    and where they stand, and each kind's threshold is the score that RECALL of
    all known ones outside the examples reach. Kinds with fewer than ten known
    cases there, or tables without unknown candidates, select nothing.
    """
    counts = candidates.groupBy("kind", "known").count().collect()
    total = sum(r["count"] for r in counts)
    draw = F.pmod(F.xxhash64("doc_id", "text_hash", "start"), F.lit(1_000_000))
    limit = F.lit(0)
    for r in counts:
        # However many others there are, each kind has known and unknown examples.
        share = min(1, max(MAX_EXAMPLES / total, MAX_EXAMPLES / (4 * len(KINDS)) / r["count"]))
        limit = F.when((F.col("kind") == r.kind) & (F.col("known") == r.known), int(1_000_000 * share)).otherwise(limit)
    example = (draw < limit) & (draw % 3 != 0)
    sample = kept(candidates.where(example), "candidates").coalesce(4)
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    learn = vectors.transform(sample).withColumn("label", F.col("known").cast("double"))
    if learn.select("label").distinct().count() < 2:
        return candidates.where("false")
    trees = GBTClassifier(maxIter=10, maxDepth=4, stepSize=0.3, seed=1).fit(learn)

    def scored(rows: DataFrame) -> DataFrame:
        raised = trees.transform(vectors.transform(rows))
        return raised.withColumn("score", vector_to_array("probability")[1])

    least = (scored(candidates.where(F.col("known") & ~example)).groupBy("kind")
             .agg(F.count("*").alias("cases"), F.percentile("score", F.lit(1 - RECALL)).alias("least"))
             .where("cases >= 10").select("kind", "least"))
    return (scored(candidates.where("NOT known")).join(F.broadcast(least), "kind")
            .where("score >= least").select(*candidates.columns))


def personal_spans(docs: DataFrame) -> DataFrame:
    """doc_id, text_hash, kind, start, end and base (by a strict rule) of all personal data.

    Spans that the trees add never overlap a strict one or each other; of
    overlapping ones the first, then the longest stays.
    """
    found = kept(matches(docs), "matches")
    base = (found.where(F.col("source").isin(KINDS)).where(base_valid())
            .select("doc_id", "text_hash", F.col("source").alias("kind"), "start", "end", F.lit(True).alias("base")))
    loose = described(found.where(~F.col("source").isin(KINDS)))
    columns = [*loose.columns]
    beside = loose.select(*columns, F.lit(False).alias("strict")).unionByName(
        base.select("doc_id", "text_hash", "kind", "start", "end", F.lit(True).alias("strict")), allowMissingColumns=True)

    def met(per: str) -> Column:
        """Along each text, does a strict span reach into the candidate?"""
        text = f"partition by {per} order by start"
        return F.expr(f"coalesce(max(if(strict, end, null)) over ({text} range between unbounded preceding and current row)"
                      " > start, false)") | F.expr(
            f"coalesce(min(if(strict, start, null)) over ({text} range between current row and unbounded following)"
            " < end, false)")

    # What a strict rule knows as another kind is neither an example nor a choice.
    candidates = kept(beside.withColumns({"known": met("doc_id, text_hash, kind"), "taken": met("doc_id, text_hash")})
                      .where("NOT strict AND (known OR NOT taken)").drop("strict", "taken"), "described")
    added = (selected(candidates).withColumn("reach", F.expr(
                 "max(end) over (partition by doc_id, text_hash order by start, end desc, source, kind "
                 "rows between unbounded preceding and 1 preceding)"))
             .where("reach IS NULL OR reach <= start")
             .select("doc_id", "text_hash", "kind", "start", "end", F.lit(False).alias("base")))
    return base.union(added)


def list_personal_data(docs: DataFrame) -> DataFrame:
    """One row for each row of docs: doc_id, counts and places of its personal data.

    ``spans`` lists all of it as kind:start:end, ``base_spans`` what the strict
    rules find, ordered by start and kind; both are empty for clean, empty and
    null texts. ``n_<kind>`` counts the strict ones. Repeated rows give repeated
    results; other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "text_hash", F.xxhash64("text"))
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    item = F.struct("start", order.alias("order"), "end", F.concat_ws(":", "kind", "start", "end").alias("named"))

    def joined(items: Column) -> Column:
        return F.array_join(F.transform(F.sort_array(items), lambda x: x["named"]), ",")

    listed = personal_spans(rows).groupBy("doc_id", "text_hash").agg(
        *[F.count_if(F.col("base") & (F.col("kind") == k)).alias(f"n_{k}") for k in KINDS],
        joined(F.collect_list(F.when(F.col("base"), item))).alias("base_spans"),
        joined(F.collect_list(item)).alias("spans"))
    return rows.drop("text").alias("a").join(
        listed.alias("b"), F.expr("a.doc_id <=> b.doc_id AND a.text_hash = b.text_hash"), "left").select(
        "a.doc_id", *[F.coalesce(f"n_{k}", F.lit(0)).alias(f"n_{k}") for k in KINDS],
        *[F.coalesce(c, F.lit("")).alias(c) for c in ("base_spans", "spans")])


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    return list_personal_data(docs).select(
        "doc_id", *[f"n_{k}" for k in KINDS], F.sha2("base_spans", 256).alias("base_sha256"), "spans")
