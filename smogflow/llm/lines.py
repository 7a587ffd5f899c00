"""Fuzzy duplicate lines: of lines that nearly repeat each other across a corpus, one stays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smogflow.llm.common import components, discard, join_groups, joined_clusters, settle

# Characters from the start of each word, and of each further stretch of a long
# word.  Long shingles are rare enough to find candidates by; short ones tell
# how much two lines have in common, as one changed word touches few of them.
CANDIDATE_SHINGLE, SHINGLE = 12, 6
BANDS, ROWS = 6, 2
# Each picks one line of a band: the one whose number is smallest after flipping these bits.
LEADERS = (0, 0x2AAAAAAAA, 0x133333333)


def shingles(line: Column, size: int = SHINGLE) -> Column:
    """Hashes of a line's character shingles."""
    pattern = rf"(?s)(?=(\S.{{0,{size - 1}}}))\S{{1,{size}}}"
    return F.transform(F.regexp_extract_all(F.lower(line), F.lit(pattern), F.lit(1)), lambda s: F.xxhash64(s))


def _bands(hashes: str) -> list[Column]:
    """MinHash values in pairs; each value orders the hashes by another mask."""
    masks = [(i + 1) * 0x9E3779B97F4A7C15 % 2**63 for i in range(BANDS * ROWS)]
    lowest = [F.array_min(F.transform(hashes, lambda h, m=m: h.bitwiseXOR(F.lit(m)))) for m in masks]
    return [F.xxhash64(F.lit(i), *lowest[i * ROWS : (i + 1) * ROWS]).alias(f"band{i}") for i in range(BANDS)]


def _sketches(hashes: str) -> list[Column]:
    """256 bits in four columns: whether an odd number of a set's hashes falls on each bit.

    Two sets differ in at least as many hashes as their sketches differ in bits.
    """

    def word(i: int) -> Column:
        own = F.filter(hashes, lambda h: F.shiftright(h, 6).bitwiseAND(F.lit(3)) == i)
        bit = lambda h: F.call_function("shiftleft", F.lit(1).cast("long"), h.bitwiseAND(F.lit(63)).cast("int"))
        return F.aggregate(own, F.lit(0).cast("long"), lambda bits, h: bits.bitwiseXOR(bit(h)))

    return [word(i).alias(f"sketch{i}") for i in range(4)]


def _may_match(similarity: float) -> Column:
    """Whether ``size`` and sketches of two sets (suffixes ``_a``, ``_b``) allow that similarity."""
    differ = sum(F.bit_count(F.col(f"sketch{i}_a").bitwiseXOR(F.col(f"sketch{i}_b"))) for i in range(4))
    return (1 + similarity) * differ <= (1 - similarity) * (F.col("size_a") + F.col("size_b")) + 1e-6


def line_duplicates(documents: DataFrame, similarity: float = 0.8) -> DataFrame:
    """All repeated lines of ``documents`` (``doc_id``, ``text``): ``doc_id``, ``line``, ``keep_id``, ``keep_line``.

    Lines end at a newline and are numbered from 0; lines without a word are
    never duplicates.  Two lines are linked if the Jaccard similarity of their
    shingle sets is at least ``similarity``.  Of all lines that links connect,
    the first by document id and number stays; the others are returned with
    the place of that line.  Rows that repeat a ``doc_id`` are treated alike,
    rows with a null id or text have no duplicates.
    """
    texts = documents.filter("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    split = texts.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "words"))
    key, found = F.unhex(F.md5("words")).alias("key"), shingles(F.col("words"), CANDIDATE_SHINGLE).alias("set")
    # A filter on the shingles themselves would compute them twice.
    hashed = split.filter(F.col("words").rlike(r"\S")).select("doc_id", "line", key, found)
    distinct = settle(
        hashed.select("doc_id", "line", "key", *_bands("set"))
        .groupBy("key")
        .agg(
            F.min(F.struct("doc_id", "line")).alias("first"),
            F.count("*").alias("n"),
            *[F.min(f"band{i}").alias(f"band{i}") for i in range(BANDS)],
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    discard()
    roots = _similar(texts, distinct, similarity)
    rooted = distinct.select("key", "first", "n", "node").join(roots, "node", "left")
    rooted = rooted.withColumn("root", F.coalesce("root", "node"))
    kept = rooted.groupBy("root").agg(F.min("first").alias("keep"), F.sum("n").alias("all")).filter("all > 1")
    found = settle(rooted.join(kept, "root").select("key", "n", "keep"))
    total = distinct.agg(F.sum("n")).first()[0] or 0
    discard(distinct)
    # Splitting the texts once more costs less than keeping all lines.
    repeated = join_groups(split.select("doc_id", "line", key), found, "key", "n", total)
    return repeated.filter(F.struct("doc_id", "line") != F.col("keep")).select(
        "doc_id", "line", F.col("keep.doc_id").alias("keep_id"), F.col("keep.line").alias("keep_line")
    )


def _similar(texts: DataFrame, distinct: DataFrame, similarity: float) -> DataFrame:
    """``node`` and ``root`` for lines that similar pairs with a common band connect.

    Each line is first compared with a few lines that lead its bands: the most
    frequent one, which edited copies often stem from, and some others.  Only where
    that leaves a band's lines unconnected are the rest compared, first by
    their sketches, which rule out most pairs below ``similarity`` and no other.
    """
    bands = F.array(*[F.col(f"band{i}") for i in range(BANDS)])
    # Moved once; the leading lines of each band and the rows they are joined with lie together.
    placed = distinct.select("node", "n", F.explode(bands).alias("band")).repartition("band")
    others = [F.min(F.col("node").bitwiseXOR(F.lit(m))).bitwiseXOR(F.lit(m)) for m in LEADERS]
    leads = F.array_distinct(F.array(F.max_by("node", F.struct("n", "node")), *others)).alias("leads")
    shared = placed.groupBy("band").agg(leads, F.count("*").alias("lines")).filter("lines > 1").drop("lines")
    crowd = settled = settle(placed.drop("n").join(shared, "band"))
    discard()

    # The shingles of these lines only, each read where the line first occurs.
    wanted = distinct.join(crowd.select("node").distinct(), "node").select("node", "key", "first.*")
    wanted = wanted.groupBy("doc_id").agg(F.collect_list(F.struct("node", "key", "line")).alias("wanted"))
    sets = (
        texts.join(wanted, "doc_id")
        .select(F.split("text", "\n").alias("lines"), F.explode("wanted").alias("at"))
        .select("at.node", "at.key", F.get("lines", F.col("at.line")).alias("words"))
        .filter(F.unhex(F.md5("words")) == F.col("key"))
        .select("node", F.array_distinct(shingles(F.col("words"))).alias("set"))
    )
    sets = sets.dropDuplicates(["node"]).select("*", F.size("set").alias("size"), *_sketches("set"))
    sets = settle(sets)
    discard()
    sketches = sets.drop("set")
    sketches_a, sketches_b = (sketches.toDF(*[f"{c}_{s}" for c in sketches.columns]) for s in "ab")

    def alike(pairs: DataFrame) -> DataFrame:
        both = pairs.join(sets.select(F.col("node").alias("a"), F.col("set").alias("set_a")), "a")
        both = both.join(sets.select(F.col("node").alias("b"), F.col("set").alias("set_b")), "b")
        common = F.size(F.array_intersect("set_a", "set_b"))
        return both.filter(common >= similarity * (F.size("set_a") + F.size("set_b") - common)).select(pairs.columns)

    led = crowd.select(F.col("node").alias("a"), F.explode("leads").alias("b")).filter("a != b").distinct()
    # Sets are long, so they only travel for the pairs that sketches leave.
    led = led.join(sketches_a, F.col("a") == F.col("node_a")).join(sketches_b, F.col("b") == F.col("node_b"))
    led = led.filter(_may_match(similarity)).select("a", "b")
    roots = settle(components(alike(led)))
    crowd = crowd.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    divided = crowd.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high"))
    rest = crowd.join(divided.filter("low != high").select("band"), "band")
    rest = settle(rest.join(sketches, "node").select("band", "node", "root", *sketches.columns[1:]))
    left, right = (rest.select("band", *[F.col(c).alias(f"{c}_{s}") for c in rest.columns[1:]]) for s in "ab")
    pairs = left.join(right, "band").filter("node_a < node_b AND root_a != root_b").filter(_may_match(similarity))
    pairs = pairs.select(F.col("node_a").alias("a"), F.col("node_b").alias("b"), "root_a", "root_b")
    pairs = settle(pairs.distinct())
    discard(settled, rest)
    joined = settle(joined_clusters(roots, alike(pairs).select(F.col("root_a").alias("a"), F.col("root_b").alias("b"))))
    discard(sets, pairs, roots)
    return joined


def without_repeated_lines(documents: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``documents`` with the lines that ``line_duplicates`` finds taken out of ``text``.

    Every row stays, also one whose text becomes empty; all columns are kept,
    and ``n_chars``, where there is one, follows the new text.
    """
    dropped = line_duplicates(documents, similarity).select("doc_id", "line").distinct()
    dropped = dropped.groupBy(F.col("doc_id").alias("_of")).agg(F.collect_list("line").alias("_dropped"))
    joined = documents.join(dropped, documents["doc_id"].cast("long") == F.col("_of"), "left")
    left = F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains("_dropped", i))
    text = F.when(F.col("_dropped").isNull(), F.col("text")).otherwise(F.array_join(left, "\n"))
    cleaned = joined.withColumn("text", text)
    if "n_chars" in documents.columns:
        cleaned = cleaned.withColumn("n_chars", F.char_length("text").cast("long"))
    return cleaned.select(*documents.columns)
