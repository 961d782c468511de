"""Remove lines that occur before, exactly or nearly, anywhere in the corpus.

Lines are compared normalised (lower case, digits as 0, marks and spaces as one
space), or as they are if nothing is left of them then.  Equal lines are copies,
however short; only blank lines always stay, as do null texts.

Lines of ``MIN_WORDS`` words or more are also compared with lines like them.  In
scripts without spaces every character counts as a word.  Like lines share passages of a few
words, which unlike lines share far more rarely than single words.  A line is taken as a ring, so that
its ends make up passages too.  Each line keeps the passages of least hash, which are mostly the same
in a line like it: ``FOURS`` passages of four words.  Edits leave few of these in a short line, which
keeps ``TRIPLES`` passages of three words, also with one word left out between them.  Lines of
``SHORT`` words keep both, so that two lines near the limit have one kind in common.  Every kept
passage is a band.

Lines that share a band are verified by edit similarity: first over whole words, where at
most half may differ, then over characters unless so few words differ that the answer is
known.  This happens in two steps.  First each line is compared with the line
that is the least of most of its bands; then only lines that are not yet in the same group are compared with each other, so the
many variants of one template don't form all their pairs.  Of each connected group only the
first occurrence in document order stays.

Everything runs on DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetledger.llm.tables import kept, linked_groups

MIN_WORDS = 5
TRIPLES, FOURS = 24, 20
SHORT = (12, 15)
LETTERS = "".join(map(chr, range(0x100, 0xD800)))  # stand for words when lines are compared by whole words
# Thai, Lao, Burmese, Khmer, kana and Han characters; ranges are tested much faster than script names.
UNSPACED = r"([\x{0E00}-\x{0EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3005}-\x{30FF}\x{3400}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{3FFFF}])"


def normalised(text: Column) -> Column:
    """The text as its lines are compared; line ends stay."""
    return F.regexp_replace(F.regexp_replace(F.lower(text), r"\p{Nd}", "0"), r"[^\p{L}\p{M}0\n]+", " ")


def occurrences(df: DataFrame, key: str, text: str) -> DataFrame:
    """(key, at, line, id): every line that isn't blank, with its number in the text from 0 and a hash."""
    line = lambda plain, raw: F.when(F.trim(plain) != "", F.trim(plain)).otherwise(F.regexp_replace(raw, r"(?U)\s+", ""))
    lines = F.zip_with(F.split(normalised(F.col(text)), "\n"), F.split(text, "\n"), line)
    return (df.select(F.col(key).alias("key"), F.posexplode(lines).alias("at", "line")).where("line <> ''")
            .withColumn("id", F.xxhash64("line")))


def words(line: Column) -> Column:
    """The line's words."""
    spaced = F.trim(F.regexp_replace(F.regexp_replace(line, UNSPACED, " $1 "), " +", " "))
    return F.split(F.when(F.octet_length(line) == F.length(line), line).otherwise(spaced), " ")


def passages() -> Column:
    """The bands of a line, from the hashes of its words (codes) and of each word with the next one (pairs)."""
    least = lambda found, n: F.slice(F.sort_array(F.array_distinct(found)), 1, n)
    triples = least(F.concat(*[joined("pairs", turned("codes", n)) for n in (2, 3)]), TRIPLES)
    fours = least(joined("pairs", turned("pairs", 2)), FOURS)
    size = F.size("codes")
    return F.when(size < MIN_WORDS, None).when(size < SHORT[0], triples).when(size > SHORT[1], fours).otherwise(F.concat(triples, fours))


def turned(codes: str, n: int) -> Column:
    """The codes of a ring of words, starting ``n`` words later."""
    return F.concat(F.slice(codes, n + 1, F.size(codes)), F.slice(codes, 1, n))


def joined(codes: str, others: Column) -> Column:
    """One code for each code and the one at the same place of the others."""
    return F.zip_with(codes, others, lambda a, b: F.xxhash64(a, b))


def banded(lines: DataFrame) -> DataFrame:
    """(band, id): the bands of each line of enough words."""
    coded = lines.select("id", F.transform(words(F.col("line")), lambda word: F.xxhash64(word)).alias("codes"))
    return coded.withColumn("pairs", joined("codes", turned("codes", 1))).select("id", F.explode(passages()).alias("band"))


def shared_bands(lines: DataFrame) -> DataFrame:
    """(band, id, hub): the bands that several lines have, with the least of these lines."""
    rows = banded(lines).repartition("band")
    hubs = rows.groupBy("band").agg(F.min("id").alias("hub"), F.max("id").alias("last")).where("hub < last")
    return rows.join(hubs.select("band", "hub").hint("merge"), "band").distinct()


def word_marks(half: int) -> Column:
    """64 of 128 bits, one set by each of the words' places; an edited word changes two of them at most."""
    bit = lambda place: F.when(F.shiftright(place, 6) == half, F.call_function("shiftleft", F.lit(1).cast("long"), place.bitwiseAND(63))).otherwise(0)
    return F.aggregate("places", F.lit(0).cast("long"), lambda marks, place: marks.bitwiseOR(bit(place.bitwiseAND(127))))


def described(lines: DataFrame) -> DataFrame:
    """(id, size, longest, words, codes, marks0, marks1): what lines are compared by; codes has one character for each word."""
    letters = F.split(F.lit(LETTERS), "")
    split = lines.select("id", F.length("line").alias("size"), words(F.col("line")).alias("split"))
    placed = split.select("id", "size", F.array_max(F.transform("split", lambda word: F.length(word))).alias("longest"), F.size("split").alias("words"),
                          F.transform("split", lambda word: F.pmod(F.hash(word), F.lit(len(LETTERS)))).alias("places"))
    codes = F.array_join(F.transform("places", lambda place: F.element_at(letters, place + 1)), "")
    return placed.select("id", "size", "longest", "words", codes.alias("codes"), word_marks(0).alias("marks0"), word_marks(1).alias("marks1"))


def edits(a: str, b: str, share: float) -> Column:
    """Characters to edit to turn one text into the other, or -1 if that is more than this share of the longer one."""
    return F.call_function("levenshtein", F.col(a), F.col(b), F.floor(share * F.greatest(F.length(a), F.length(b)) + 1e-9).cast("int"))


def swaps(a: str, b: str, changed: str) -> Column:
    """Characters to edit if the lines differ only in words put in place of others, as many as changed; null if not."""
    gone, new = (F.array_except(F.split(x, " "), F.split(y, " ")) for x, y in ((a, b), (b, a)))
    cost = F.aggregate(F.zip_with(gone, new, lambda x, y: F.levenshtein(x, y)), F.lit(0), lambda total, n: total + n)
    return F.when((F.size(gone) == F.col(changed)) & (F.size(new) == F.col(changed)), cost)


def comparable(a: str, b: str, similarity: float) -> Column:
    """Whether two lines may be alike by their lengths and the marks of their words: most pairs end here."""
    least, most = (f(f"{a}size", f"{b}size") for f in (F.least, F.greatest))
    # No more than half of the words may differ.
    marks = sum(F.bit_count(F.col(f"{a}{m}").bitwiseXOR(F.col(f"{b}{m}"))) for m in ("marks0", "marks1"))
    return (least >= most * similarity - 1e-9) & (marks <= F.greatest(f"{a}words", f"{b}words"))


def alike(pairs: DataFrame, lines: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Those of the pairs (a, b) of line ids whose lines have this edit similarity."""
    # Word codes are short: the lines themselves are moved only for pairs that share half of their words.
    pairs, codes = kept(pairs, "pairs"), texts.select("id", "codes", "size", "longest")
    most = F.greatest(F.length("v"), F.length("w"))
    # Words that the other line lacks have changed; they are counted much faster than edits.
    lacks = lambda a, b: F.length(F.call_function("translate", F.col(a), F.col(b), F.lit(""))) * 2 <= most
    close = (pairs.join(codes.toDF("a", "v", "size_a", "longest_a"), "a").join(codes.toDF("b", "w", "size_b", "longest_b"), "b")
             .where(lacks("v", "w") & lacks("w", "v")).withColumn("changed", edits("v", "w", 0.5)).where("changed >= 0"))
    # An edited word costs its length and a space at most, so few edited words settle a pair.
    few = F.col("changed") * (F.greatest("longest_a", "longest_b") + 1) <= (1 - similarity) * F.greatest("size_a", "size_b")
    close = kept(close.select("a", "b", "changed", few.alias("few")), "close")
    rest = close.where("not few")
    whole = lines.join(rest.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "id", "left_semi").dropDuplicates(["id"])
    rest = rest.join(whole.toDF("a", "x"), "a").join(whole.toDF("b", "y"), "b")
    swapped = F.coalesce(swaps("x", "y", "changed") <= (1 - similarity) * F.greatest(F.length("x"), F.length("y")), F.lit(False))
    # The time of a distance grows with its limit, and most like lines differ far less than they may.
    same = swapped | (edits("x", "y", (1 - similarity) / 5) >= 0) | (edits("x", "y", 1 - similarity) >= 0)
    return close.where("few").select("a", "b").union(rest.where(same).select("a", "b"))


def similar_lines(lines: DataFrame, similarity: float) -> DataFrame:
    """(node, label): the group of every line that is like another one."""
    shared = kept(shared_bands(lines), "shared")
    wanted = lines.join(shared.select("id").distinct(), "id", "left_semi")
    texts = kept(described(wanted).dropDuplicates(["id"]), "texts")
    about = texts.select("id", "size", "words", "marks0", "marks1")
    # First each line is compared with the one that is the least of most of its bands.
    hubs = shared.where("hub <> id").groupBy("id", "hub").count().groupBy("id").agg(F.max_by("hub", F.struct("count", "hub")).alias("hub"))
    named = lambda side: about.select([F.col(c).alias(f"{side}_{c}") for c in about.columns])
    pairs = hubs.join(named("a"), F.col("hub") == F.col("a_id")).join(named("b"), F.col("id") == F.col("b_id")).where(comparable("a_", "b_", similarity))
    first = kept(alike(pairs.select(F.col("hub").alias("a"), F.col("id").alias("b")), lines, texts, similarity), "near")
    groups = linked_groups(first)
    members = (shared.join(about, "id").join(groups, F.col("id") == F.col("node"), "left")
               .select("band", *about.columns, F.coalesce("label", "id").alias("label")))
    band = Window.partitionBy("band")
    left = members.withColumns({"low": F.min("label").over(band), "high": F.max("label").over(band)}).where("low < high").drop("low", "high")
    a, b = left.alias("a"), left.alias("b")
    apart = (F.col("a.band") == F.col("b.band")) & (F.col("a.id") < F.col("b.id")) & (F.col("a.label") != F.col("b.label"))
    second = a.join(b, apart & comparable("a.", "b.", similarity)).select(F.col("a.id").alias("a"), F.col("b.id").alias("b")).distinct()
    return linked_groups(first.union(alike(second, lines, texts, similarity)))


def repeated_lines(df: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = 0.8) -> DataFrame:
    """(key, at): the lines to remove.  The first occurrence is the one with the least key, then the least line number."""
    lines = kept(occurrences(df, key, text), "lines")
    groups = similar_lines(lines.select("id", "line"), similarity)
    grouped = lines.select("key", "at", "id").join(groups, F.col("id") == F.col("node"), "left").select("key", "at", F.coalesce("label", "id").alias("line"))
    grouped = kept(grouped, "groups")
    stays = grouped.groupBy("line").agg(F.min(F.struct("key", "at")).alias("stays"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return grouped.join(stays, "line").where(F.struct("key", "at") != F.col("stays")).select(F.col("key").alias(key), "at")


def without_lines(df: DataFrame, removed: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``df`` with the given (key, at) lines taken out of its texts; other columns stay."""
    gone = removed.groupBy(key).agg(F.collect_set("at").alias("_gone"))
    left = F.filter(F.split(text, "\n"), lambda _, at: ~F.array_contains("_gone", at))
    return (df.join(gone, key, "left").withColumn(text, F.when(F.col("_gone").isNull(), F.col(text)).otherwise(F.array_join(left, "\n")))
            .select(*df.columns))
