"""Find personal data, and words that give it away.

Addresses and numbers are found by pattern. A word can reveal them too: a name that
nearly always stands beside one e-mail address tells who it is, with the address
masked. How much a word reveals is its pointwise mutual information with the value,
counted over the whole corpus, as a share of the value's own information content.
Such a word is marked wherever it stands, also far from the value.
Everything runs as built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from apmlake.llm.common import read_table, stored

# Possessive forms of the plain patterns: the same matches without backtracking or
# recursion, whatever the length of a text. \G is the end of the match before.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = tuple(PATTERNS)

# Words within so many characters of a value are its context.
CONTEXT = 48
# A word is disclosing from this share of the value's information on, if it stands beside so many mentions.
DISCLOSURE = 0.9
MIN_MENTIONS = 3
MARK, OTHER = "\x00", "\x01"


def _passes(kind: str, value: Column) -> Column:
    """Whether a match of the pattern is a value of its kind."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9]|(?<=0))(?:\.|$)){4}$")
    if kind == "phone":
        return F.length(digits).between(9, 15)
    if kind == "card":
        places = F.sequence(F.lit(1), F.length(digits))
        twice = lambda i, d: F.when(i % 2 == 1, d).when(d > 4, 2 * d - 9).otherwise(2 * d)
        total = F.aggregate(places, F.lit(0), lambda n, i: n + twice(i, F.substr(F.reverse(digits), i, F.lit(1)).cast("int")))
        return F.when(F.length(digits).between(13, 19), total % 10 == 0).otherwise(False)
    return F.lit(True)


def _parts(kind: str, text: Column) -> Column:
    """The text cut at each match: gaps at even places, matches at odd ones."""
    marked = F.regexp_replace(text, PATTERNS[kind], f"{MARK}$0{MARK}")
    return F.transform(F.split(marked, MARK), lambda x, i: F.struct(
        F.lit(kind).alias("kind"), i.alias("place"), F.length(x).alias("size"), F.when(i % 2 == 1, x).alias("value"),
        F.when(i % 2 == 0, F.left(x, F.lit(CONTEXT))).alias("head"), F.when(i % 2 == 0, F.right(x, F.lit(CONTEXT))).alias("tail")))


def find_values(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows, values): rows has row_id, doc_id and text of every document; values has
    row_id, kind, first, last, value and the text right before and after it."""
    text = F.translate(F.coalesce("text", F.lit("")), MARK, OTHER)
    parts = F.concat(*(_parts(kind, text) for kind in KINDS))
    cut = stored(docs.select(F.monotonically_increasing_id().alias("row_id"), "doc_id", "text", parts.alias("parts")), "text-parts")
    each = cut.where(F.size("parts") > len(KINDS)).select("row_id", F.explode("parts").alias("part")).select("row_id", "part.*")
    order = Window.partitionBy("row_id", "kind").orderBy("place")
    placed = each.select(
        "row_id", "kind", "value", "size",
        (F.sum("size").over(order) - F.col("size")).alias("first"),
        F.lag("tail").over(order).alias("before"), F.lead("head").over(order).alias("after"))
    valid = F.lit(False)
    for kind in KINDS:
        valid = F.when(F.col("kind") == kind, _passes(kind, F.col("value"))).otherwise(valid)
    values = placed.where(F.col("value").isNotNull()).where(valid)
    return cut.select("row_id", "doc_id", "text"), stored(values.withColumn("last", F.col("first") + F.col("size")).drop("size"), "personal-values")


def _context_words(values: DataFrame) -> DataFrame:
    """One row per whole word near each mention of a value: the mention's place and the lower-case word's hash."""
    def words(side: str, start: Column, cut: Column) -> Column:
        runs = F.regexp_extract_all(side, F.lit(r"\p{L}+|[^\p{L}]+"), F.lit(0))
        spans = F.transform(runs, lambda x, i: F.struct(
            (start + F.length(F.array_join(F.slice(runs, 1, i), ""))).alias("first"), F.length(x).alias("size"),
            F.lower(x).alias("word"), cut(i, F.size(runs)).alias("cut")))
        return F.filter(spans, lambda x: x["word"].rlike(r"^\p{L}{3,}$") & ~x["cut"])

    # A word at the far end of a full context may be cut off, so it doesn't count.
    full = lambda side: F.length(side) == CONTEXT
    near = F.concat(words("before", F.col("first") - F.length("before"), lambda i, n: full("before") & (i == 0)),
                    words("after", F.col("last"), lambda i, n: full("after") & (i == n - 1)))
    each = values.select("row_id", "kind", "value", "first", F.explode(near).alias("near"))
    return each.select("row_id", "kind", "value", F.col("first").alias("mention"), F.xxhash64("near.word").alias("word_id"))


def disclosing_words(docs: DataFrame, values: DataFrame, near: DataFrame, disclosure: float = DISCLOSURE,
                     min_mentions: int = MIN_MENTIONS) -> DataFrame:
    """(kind, value, word_id, share): words that reveal a value, and how much of its information they give."""
    words = docs.select(F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word")).where("length(word) >= 3")
    seen = stored(words.groupBy(F.xxhash64("word").alias("word_id")).agg(F.count("*").alias("n_word")), "word-counts")
    total = seen.agg(F.coalesce(F.sum("n_word"), F.lit(0))).first()[0]
    mentions = values.groupBy("kind", "value").agg(F.count("*").alias("n_value"))
    # Counted per mention first, so that a value in very many places is summed in parts.
    together = near.groupBy("kind", "value", "word_id", "row_id", "mention").agg(F.count("*").alias("n"))
    together = together.groupBy("kind", "value", "word_id").agg(F.sum("n").alias("n_both"), F.count("*").alias("n_mentions"))
    rated = together.where(F.col("n_mentions") >= min_mentions).join(seen, "word_id").join(mentions, ["kind", "value"])
    information = F.log2(F.lit(float(total + 1)) / F.col("n_value"))
    given = information + F.log2(F.least(F.lit(1.0), F.col("n_both") / F.col("n_word")))
    return rated.select("kind", "value", "word_id", (given / information).alias("share")).where(F.col("share") >= disclosure)


def _places_of_words(rows: DataFrame, words: DataFrame) -> DataFrame:
    """(row_id, first, last) for every place in the texts of ``rows`` where a word of ``words`` (word_id) stands."""
    own = F.transform(F.regexp_extract_all("text", F.lit(r"\p{L}{3,}"), F.lit(0)), lambda x: F.xxhash64(F.lower(x)))
    each = rows.select("row_id", F.explode(F.array_distinct(own)).alias("word_id"))
    holders = stored(each.join(words, "word_id").groupBy("row_id").agg(F.collect_set("word_id").alias("sought")), "rows-with-terms")
    runs = F.transform(F.regexp_extract_all("text", F.lit(r"\p{L}+|[^\p{L}]+"), F.lit(0)), lambda x: F.struct(
        F.length(x).alias("size"), F.array_contains("sought", F.xxhash64(F.lower(x))).alias("found")))
    pieces = rows.join(holders, "row_id").select("row_id", F.posexplode(runs).alias("place", "run"))
    last = F.sum("run.size").over(Window.partitionBy("row_id").orderBy("place"))
    return pieces.select("row_id", (last - F.col("run.size")).alias("first"), last.alias("last"), "run.found").where("found").drop("found")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, spans) for every row of ``docs``, which has doc_id and text.

    A span has kind, first and last (characters, end exclusive). Kinds are email, ip,
    card and phone, and ``term`` for a word that discloses a value, wherever it stands
    outside the values themselves. Spans are sorted by kind as listed, then place. Null and empty texts have none; repeated rows
    give repeated results. Columns other than doc_id and text are ignored.
    """
    rows, values = find_values(docs)
    near = stored(_context_words(values), "context-words")
    revealing = stored(disclosing_words(docs, values, near).select("word_id").distinct(), "disclosing-words")
    terms = _places_of_words(rows, revealing).select("row_id", F.lit("term").alias("kind"), "first", "last")
    # A word inside a value is masked with it.
    is_term = F.col("kind") == "term"
    before = Window.partitionBy("row_id").orderBy("first", is_term).rowsBetween(Window.unboundedPreceding, 0)
    covered = F.coalesce(F.max(F.when(~is_term, F.col("last"))).over(before), F.lit(0))
    spans = values.select("row_id", "kind", "first", "last").unionAll(terms).withColumn("covered", covered)
    spans = spans.where(~is_term | (F.col("covered") <= F.col("first")))
    place = F.array_position(F.array(*map(F.lit, [*KINDS, "term"])), F.col("kind"))
    listed = spans.groupBy("row_id").agg(F.array_sort(F.collect_list(F.struct(
        place.alias("place"), F.col("first").cast("long").alias("first"), F.col("last").cast("long").alias("last"), "kind"))).alias("spans"))
    none = F.array().cast(listed.schema["spans"].dataType)
    return rows.drop("text").join(listed, "row_id", "left").select("doc_id", F.coalesce("spans", none).alias("spans"))


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with each value generalised to its kind in brackets, and disclosing words removed."""
    ordered = F.array_sort(F.transform(spans, lambda x: F.struct(x["first"].alias("first"), x["last"].alias("last"), x["kind"].alias("kind"))))
    start = F.struct(F.lit("").alias("done"), F.lit(0).cast("long").alias("at"))
    piece = lambda a, b: F.substr(text, (a + 1).cast("int"), F.greatest(b - a, F.lit(0)).cast("int"))
    label = lambda x: F.when(x["kind"] == "term", "").otherwise(F.concat(F.lit("["), x["kind"], F.lit("]")))
    # A span that begins inside the one before only extends it.
    return F.aggregate(ordered, start, lambda a, x: F.struct(
        F.concat(a["done"], piece(a["at"], x["first"]), F.when(x["first"] >= a["at"], label(x)).otherwise("")).alias("done"),
        F.greatest(a["at"], x["last"]).alias("at")),
        lambda a: F.concat(a["done"], piece(a["at"], F.length(text).cast("long"))))


def personal_data_report(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document."""
    found = find_personal_data(read_table(spark, root, "documents").select("doc_id", "text"))
    text = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["first"], x["last"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(text(F.filter("spans", lambda x: x["kind"] != "term")), 256).alias("base_sha256"),
                        text(F.col("spans")).alias("spans"))
