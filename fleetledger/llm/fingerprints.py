"""Document fingerprints that add up: a homomorphic hash of a text's paragraphs.

Every paragraph hashes to a wide vector of numbers and a document's fingerprint
is the sum of its paragraphs' vectors, each number modulo a power of two.  The
order of paragraphs doesn't matter, and a paragraph is inserted or deleted by
adding or subtracting its vector.

A vector has two parts.  Eight exact numbers come from the whole paragraph and
tell equal documents from others.  The other 64 are votes, one up or down from
each of its phrases; they stay close when paragraphs share most phrases, and their cosine is
the likeness of two documents.  Phrases end at punctuation marks and after words with certain
last letters, so an edit changes only the phrases around it, also in texts without marks.

A null text counts as empty, and all empty texts share one fingerprint.  Equal
texts have equal fingerprints, as have texts with the same paragraphs in
another order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetledger.llm.tables import kept

EXACT_BITS, VOTE_BITS = 32, 22
# Marks of Latin and East Asian scripts, or a space after one of some letters, which end about every third word.
PHRASE_END = r"[.,;:!?\n。、，；：！？]+|(?<=[adgkmortuz]) "
_EVERY = 1 | 1 << VOTE_BITS | 1 << 2 * VOTE_BITS


def _added(total: Column, values: Column, bits: int) -> Column:
    """Sum of two vectors, number by number, modulo a power of two."""
    return F.zip_with(total, values, lambda a, b: (a + b).bitwiseAND(F.lit((1 << bits) - 1)))


def fingerprint(text: Column) -> Column:
    """The sum of the text's paragraph vectors: a struct of ``exact``, ``packed`` (counts of votes up) and ``phrases``.

    Three counts share each packed number, 22 bits apart.
    """
    text = F.coalesce(text, F.lit(""))
    zeros = lambda n: F.array_repeat(F.lit(0).cast("long"), n)
    numbers = lambda n: F.array(*map(F.lit, range(n)))
    low = F.lit((1 << EXACT_BITS) - 1)
    exact = F.aggregate(F.split(text, "\n"), zeros(8), lambda total, paragraph: _added(
        total, F.transform(numbers(8), lambda k: F.xxhash64(k, paragraph).bitwiseAND(low)), EXACT_BITS))
    phrases = F.filter(F.split(text, PHRASE_END), lambda phrase: F.trim(phrase) != "")
    packed = F.aggregate(F.transform(phrases, lambda phrase: F.xxhash64(phrase)), zeros(VOTE_BITS), lambda total, h: F.zip_with(
        total, numbers(VOTE_BITS), lambda a, k: (a + F.call_function("shiftrightunsigned", h, k).bitwiseAND(F.lit(_EVERY))).bitwiseAND(F.lit((1 << 63) - 1))))
    return F.struct(exact.alias("exact"), packed.alias("packed"), F.size(phrases).cast("long").alias("phrases"))


def combined(a: Column, b: Column) -> Column:
    """Fingerprint of two fingerprints' paragraphs together."""
    return F.struct(_added(a["exact"], b["exact"], EXACT_BITS).alias("exact"), _added(a["packed"], b["packed"], 63).alias("packed"),
                    (a["phrases"] + b["phrases"]).alias("phrases"))


def encoded(print_: Column) -> Column:
    """The fingerprint as text, in hexadecimal digits."""
    digits = lambda values, size: F.array_join(F.transform(values, lambda x: F.lpad(F.hex(x), size, "0")), "")
    return F.lower(F.concat(digits(print_["exact"], EXACT_BITS // 4), digits(print_["packed"], 16), F.hex(print_["phrases"])))


def votes(print_: Column) -> Column:
    """Votes up less votes down, one number for each bit of the phrases' hashes."""
    count = lambda k: F.transform(print_["packed"], lambda x: F.shiftrightunsigned(x, k * VOTE_BITS).bitwiseAND(F.lit((1 << VOTE_BITS) - 1)))
    # The last two of the third counts have no bit behind them.
    third = F.filter(count(2), lambda _, at: at % VOTE_BITS < 64 - 2 * VOTE_BITS)
    return F.transform(F.concat(count(0), count(1), third), lambda n: (2 * n - print_["phrases"]).cast("double"))


def likeness(a: Column, b: Column) -> Column:
    """Cosine of two vectors of votes, 0 where they point apart or one has none."""
    dot = lambda x, y: F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda total, p: total + p)
    norms = F.sqrt(dot(a, a)) * F.sqrt(dot(b, b))
    return F.when(norms == 0, F.lit(0.0)).otherwise(
        F.greatest(F.lit(0.0), F.least(F.lit(1.0), dot(a, b) / norms)))


def with_following(df: DataFrame, key: str, text: str) -> DataFrame:
    """Add ``next_text``, the text of the next row in descending ``key`` order (after the last: of the first).

    Returns ``key``, ``text`` (null as empty) and ``next_text``.  Rows are dealt into
    ranges of about equal counts, and only the last row of each range is
    looked up from outside it.  Equal keys follow one another by text hash.
    """
    ranges = max(2, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    cuts = df.agg(F.percentile_approx(key, [k / ranges for k in range(1, ranges)], 20 * ranges)).first()[0]
    cuts = F.array(*[F.lit(c).cast("long") for c in sorted(set(cuts or [0]))])
    rows = df.select(key, F.coalesce(text, F.lit("")).alias(text),
                     F.size(F.filter(cuts, lambda c: c < F.col(key))).alias("_range"))
    named = F.struct(F.col(key), F.xxhash64(text).alias("h"))
    along, every = Window.orderBy("_range"), Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    edges = kept(rows.groupBy("_range").agg(F.max(named).alias("_last")), "edges").select(
        "_range", F.coalesce(F.lag("_last").over(along), F.last("_last").over(every)).alias("_wanted"))
    edges = (rows.select(named.alias("_wanted"), F.col(text).alias("_edge_text")).join(edges.withColumnRenamed("_range", "_for"), "_wanted")
             .groupBy(F.col("_for").alias("_range")).agg(F.first("_edge_text").alias("_edge_text")))
    within = Window.partitionBy("_range").orderBy(key, F.xxhash64(text))
    return rows.withColumns({"_at": F.row_number().over(within), "_prior": F.lag(text).over(within)}).join(edges, "_range").select(
        key, text, F.when(F.col("_at") == 1, F.col("_edge_text")).otherwise(F.col("_prior")).alias("next_text"))


def compare_edits(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every text and an edited copy of it, and compare them.

    The edited copy has its last third replaced by as many characters from the
    start of the next document in descending key order.  Returns the key,
    ``n_chars``, ``edited_sha256``, both fingerprints, and the likeness of the
    text's fingerprint to the edited copy's and to the next document's.
    """
    rows = with_following(df, key, text)
    third = F.floor(F.length(text) / 3).cast("int")
    edited = F.concat(F.substring(F.col(text), F.lit(1), F.length(text) - third), F.substring(F.col("next_text"), F.lit(1), third))
    # Exploding an array of one keeps Spark from working the fingerprints out again for each use of their parts.
    prints = rows.select(key, F.length(text).cast("long").alias("n_chars"), text, edited.alias("_edited"), "next_text").select(
        key, "n_chars", F.sha2("_edited", 256).alias("edited_sha256"), F.explode(F.array(F.struct(*[
            fingerprint(F.col(c)).alias(n) for c, n in ((text, "_own"), ("_edited", "_copy"), ("next_text", "_next"))]))).alias("_prints")).select(
        key, "n_chars", "edited_sha256", "_prints.*")
    compared = prints.select("*", votes(F.col("_own")).alias("_a"), votes(F.col("_copy")).alias("_b"), votes(F.col("_next")).alias("_c"))
    near = lambda other, votes: F.when(F.col("_own") == F.col(other), F.lit(1.0)).otherwise(likeness(F.col("_a"), F.col(votes)))
    return compared.select(
        key, "n_chars", "edited_sha256", encoded(F.col("_own")).alias("fingerprint"), encoded(F.col("_copy")).alias("edited_fingerprint"),
        near("_copy", "_b").alias("near_edited"), near("_next", "_c").alias("near_next"))
