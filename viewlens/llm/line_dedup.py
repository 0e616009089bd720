"""Lines that repeat across a corpus, exactly or but for a few words.

The edit bound grows with the line: one word, or one in twenty. Candidates are found without
loss in two ways. Lines that may differ by one word emit the hashes of their deletion
variants: two lines are one word apart only if deleting one word (or none) from each can
make them equal. Only lines that share their first or their last half with another line do so, as
a single edit leaves one half alone. Longer lines emit marks: a few edits leave a long run of
words alone, and the least hash in every window shorter than that run is the same in both.
Lines with the same mark are compared with the earliest of them, those not close to it with the
next, and so on for a few rounds. Of the groups that then hold open lines, small ones are compared
in full. In larger ones the lines still open meet all earlier ones that share one of their rarest
runs of words, so that quoting a common passage pairs nothing. All candidates are held to the edit
distance of the whole lines.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewlens.llm.common import documents, line_marks, normal_words, sized, stored, without_lines

#: Fewest words of lines that go as near copies, and words per allowed edit.
NEAR = 5
WORDS_PER_EDIT = 20
#: Shortest line that can have a near copy two edits away (the longer of both has 40 words).
LONG = 2 * WORDS_PER_EDIT - 2
#: Words that a mark covers, and the low bits of a word's hash that hold its place in the line.
MARK = 5
PLACE_BITS = 31
#: Rounds in which lines with the same mark meet the earliest one left.
ROUNDS = 4
#: Most lines left of a group that are all compared with each other.
SMALL = 16
#: Most groups that are broadcast. The driver holds every broadcast, and a shuffle of such narrow rows costs little.
FEW = 250_000
#: Words of the runs by which the last candidates are found.
RUN = 3
PLACE = ("doc_id", "text_hash", "line_no")


def text_lines(docs: DataFrame) -> DataFrame:
    """One row per line: ``doc_id, text_hash, line_no, text``."""
    # The text is hashed before it is cut, not once for each of its lines.
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.split("text", "\n").alias("lines"))
    return texts.select("doc_id", "text_hash", F.posexplode("lines").alias("line_no", "text"))


def deletion_variants(lines: DataFrame) -> DataFrame:
    """Hash of every line without each of its words: ``line, deleted, variant``.

    ``deleted`` counts from 1; the row with 0 is the whole line. A variant's hash is the xor
    of its words' hashes, each salted with its position in the variant, so running totals
    give all variants of a line in one pass.
    """
    words = lines.select("line", F.posexplode("words").alias("i", "word"))
    words = words.select("line", "i", F.xxhash64("word", "i").alias("here"), F.xxhash64("word", F.col("i") - 1).alias("shifted"))
    line = Window.partitionBy("line").orderBy("i")
    before = F.bit_xor("here").over(line.rowsBetween(Window.unboundedPreceding, -1))
    up_to = F.bit_xor("shifted").over(line.rowsBetween(Window.unboundedPreceding, 0))
    every = Window.partitionBy("line")
    deleted = words.select(
        "line", "i",
        F.coalesce(before, F.lit(0)).bitwiseXOR(up_to).bitwiseXOR(F.bit_xor("shifted").over(every)).alias("variant"),
        F.bit_xor("here").over(every).alias("whole"),
    )
    both = F.when(F.col("i") == 0, F.array(F.struct(F.lit(0).alias("d"), F.col("whole").alias("v")))).otherwise(F.array())
    both = F.concat(both, F.array(F.struct((F.col("i") + 1).alias("d"), F.col("variant").alias("v"))))
    rows = deleted.select("line", F.explode(both).alias("x"))
    return rows.select("line", F.col("x.d").alias("deleted"), F.col("x.v").alias("variant"))


def half_keys(words: Column) -> Column:
    """Hashes of a line's first and last half, as cut for partners as long or one word longer."""
    n = F.size(words)
    keys = [F.xxhash64(F.lit(end), n + more, F.slice(words, start, (n + more) / 2))
            for more in (0, 1) for end, start in (("first", F.lit(1)), ("last", -F.floor((n + more) / 2).cast("int")))]
    return F.array(*keys)


def bound(value: Column, use) -> Column:
    """``use(value)`` with the value computed once a row, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def marks(words: Column) -> Column:
    """Hashes of five words around the least word of every window that near copies share.

    ``k`` edits leave a run of at least ``(n - k) / (k + 1)`` words alone, with ``k = n / 20`` no less
    than ``19 n / (n + 20)``. A longer line's larger windows only pick what smaller ones pick too.
    """
    n, side = F.size(words), MARK // 2
    window = F.ceil((WORDS_PER_EDIT - 1) * n / (n + WORDS_PER_EDIT)).cast("int") - 2 * side
    # A word's hash with its place in the low bits: the least one tells where it stands.
    place = F.lit((1 << PLACE_BITS) - 1).cast("long")
    least = F.transform(words, lambda w, i: F.xxhash64(w).bitwiseAND(F.lit(-1 << PLACE_BITS)).bitwiseOR(i))
    least = F.slice(least, side + 1, n - 2 * side)

    def least_of_two(values: Column, apart: Column) -> Column:
        return bound(values, lambda v: F.zip_with(v, F.slice(v, apart + 1, n), lambda a, b: F.least(a, b)))

    # Windows have 9 to 15 words, so two overlapping eights cover each.
    for apart in (F.lit(1), F.lit(2), F.lit(4), window - 8):
        least = least_of_two(least, apart)
    picked = F.array_distinct(F.slice(least, 1, n - 2 * side - window + 1))
    return F.transform(picked, lambda h: F.xxhash64(F.slice(words, h.bitwiseAND(place).cast("int") + 1 - side, MARK)))


def word_codes(hashes: Column) -> Column:
    """One character per word, drawn by its hash from a million, so that string distance counts words."""
    code = F.transform(hashes, lambda h: F.hex(F.pmod(h, F.lit(0xF0000)) + 0x10000))
    return F.decode(F.unhex(F.concat(F.lit("000"), F.array_join(code, "000"))), "UTF-32")


def word_bits(hashes: Column) -> Column:
    """64 bits, of which every word's hash flips one: an edit changes two at most.

    Words with the same code flip the same bit.
    """
    flip = lambda h: F.call_function("shiftleft", F.lit(1).cast("long"), h.bitwiseAND(F.lit(63)).cast("int"))
    return F.aggregate(hashes, F.lit(0).cast("long"), lambda bits, h: bits.bitwiseXOR(flip(h)))


def variant_pairs(spark: SparkSession, words: DataFrame) -> DataFrame:
    """Pairs ``line, earlier`` that may be one word apart, from ``line, words``."""
    variants = stored(spark, deletion_variants(words), "line-variants")
    # The same word replaced: all lines of a group are one word apart, so the earliest stands for it.
    cut = variants.filter("deleted > 0")
    first = cut.groupBy("variant", "deleted").agg(F.min("line").alias("earlier"), F.count("*").alias("n")).filter("n > 1").drop("n")
    replaced = cut.join(sized(stored(spark, first, "variant-groups")), ["variant", "deleted"]).filter("earlier < line")
    # A word more: each shortened line equals one whole line at most.
    whole = variants.filter("deleted = 0").select("variant", F.col("line").alias("whole"))
    longer = cut.select("variant", "line").join(sized(whole), "variant")
    return replaced.select("line", "earlier").union(longer.select(F.greatest("line", "whole"), F.least("line", "whole")))


def within_bound(spark: SparkSession, pairs: DataFrame, words: DataFrame) -> DataFrame:
    """The ``line`` of every pair ``line, earlier`` whose edit distance is within the bound.

    Lengths and bits rule out most pairs before any line's codes are fetched.
    """
    edits = F.greatest(F.lit(1), F.floor(F.greatest("n", "m") / WORDS_PER_EDIT).cast("int"))
    # Both lines of a pair are looked up in the same columns, so that one broadcast serves both joins.
    brief = sized(words.select("line", "n", "bits"))
    pairs = pairs.select("line", "earlier").distinct().join(brief, "line")
    pairs = pairs.select(F.col("line").alias("later"), F.col("earlier").alias("line"), F.col("n").alias("m"), F.col("bits").alias("others"))
    pairs = pairs.join(brief, "line").withColumnsRenamed({"line": "earlier", "later": "line"}).withColumn("edits", edits)
    pairs = pairs.filter((F.abs(F.col("n") - F.col("m")) <= F.col("edits")) & (F.bit_count(F.col("bits").bitwiseXOR(F.col("others"))) <= 2 * F.col("edits")))
    pairs = stored(spark, pairs.select("line", "earlier", "edits"), "line-pairs")
    wanted = pairs.select("earlier").distinct()
    earlier = words.select(F.col("line").alias("earlier"), F.col("codes").alias("earlier_codes")).join(sized(wanted), "earlier", "semi")
    both = words.select("line", "codes").join(sized(pairs), "line").join(earlier, "earlier")
    near = both.filter("levenshtein(codes, earlier_codes, edits) >= 0").select("line").distinct()
    return stored(spark, near, "near-copies")


def rare_runs(spark: SparkSession, words: DataFrame) -> DataFrame:
    """``line, n, runs``: the rarest runs of three words of each line, as far as other lines hold them.

    An edit touches three runs at most, so of one run more than all edits can touch, taken by one
    order of all runs, near copies share at least one. ``runs`` is in that order. A passage that many lines quote is common,
    and what else they say is rare: it fills their share, and such lines do not meet.
    """
    # The last runs of a line are shorter. A run that a line repeats counts once.
    runs = bound(F.split("codes", ""), lambda c: F.transform(c, lambda w, i: F.xxhash64(w, *[F.get(c, i + k) for k in range(1, RUN)])))
    runs = words.select("line", "n", F.array_distinct(runs).alias("runs"))
    runs = runs.select("line", "n", F.size("runs").alias("held"), F.explode("runs").alias("run"))
    runs = stored(spark, runs, "line-runs")
    common = stored(spark, runs.groupBy("run").agg(F.count("*").alias("lines")).filter("lines > 1"), "shared-runs")
    # Runs of one line only come first in the order; they are counted, not ranked.
    line = Window.partitionBy("line")
    ranked = runs.join(sized(common), "run").withColumn("alone", F.col("held") - F.count("*").over(line))
    ranked = ranked.withColumn("rank", F.row_number().over(line.orderBy("lines", "run")))
    # The longer of two near copies has at most n / 19 edits.
    most = RUN * F.floor(F.col("n") / (WORDS_PER_EDIT - 1)) + 1
    rarest = F.transform(F.sort_array(F.collect_list(F.struct("rank", "run"))), lambda x: x["run"])
    ranked = ranked.filter(F.col("alone") + F.col("rank") <= most).groupBy("line", "n").agg(rarest.alias("runs"))
    return stored(spark, ranked, "rare-runs")


def near_repeats(spark: SparkSession, docs: DataFrame, distinct: DataFrame) -> DataFrame:
    """The lines, as ``line, place``, that have an earlier line within the edit bound."""
    held = distinct.select("line", "place", "n", F.explode("keys").alias("key"))
    # A line holds each of its keys once, so a key that comes twice is in two lines.
    common = held.groupBy("key").agg(F.count("*").alias("lines")).filter("lines > 1").select("key")
    held = stored(spark, held.join(sized(stored(spark, common, "shared-keys")), "key"), "lines-by-key")
    # From here on lines go by numbers that rise with their places, so the lesser of two is the earlier.
    chosen = held.select(F.col("line").alias("hash"), "place").distinct().orderBy("place")
    chosen = stored(spark, chosen.select(F.monotonically_increasing_id().alias("line"), "hash", "place"), "near-lines")

    document = F.struct("place.doc_id", "place.text_hash").alias("document")
    wanted = chosen.groupBy(document).agg(F.collect_list(F.struct("line", "place.line_no")).alias("wanted"))
    wanted = stored(spark, wanted, "near-line-documents")
    texts = docs.select("doc_id", "text").join(sized(wanted, "wanted"), F.struct("doc_id", F.xxhash64("text").alias("text_hash")).eqNullSafe(F.col("document")))
    found = bound(F.split("text", "\n"), lambda lines: F.transform("wanted", lambda x: F.struct(x["line"].alias("line"), F.get(lines, x["line_no"]).alias("text"))))
    found = texts.select(F.explode(found).alias("found")).select("found.line", normal_words(F.col("found.text")).alias("words"))
    n = F.size("words")
    short = F.when(n < 2 * WORDS_PER_EDIT, F.col("words"))
    found = found.select("line", n.alias("n"), short.alias("words"), F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    words = found.select("line", "n", "words", word_codes(F.col("hashes")).alias("codes"), word_bits(F.col("hashes")).alias("bits"))
    words = stored(spark, words, "near-line-words")
    if words.count() > chosen.count():  # rows that repeat an id and text give their lines again
        words = stored(spark, words.dropDuplicates(["line"]), "near-line-words")

    # Most near copies are close to the earliest line of like length with the same mark.
    # Lengths of near copies differ by 5% at most, so they are in the same band of 6% or in neighbours.
    band = F.floor(F.log(F.col("n")) / F.log(F.lit(1.06)))
    groups = F.array(*[F.struct(F.xxhash64("key", band + k).alias("group"), F.lit(k == 0).alias("own")) for k in (-1, 0, 1)])
    around = held.filter(F.col("n") >= LONG).select(F.col("line").alias("hash"), "n", "key").join(sized(chosen.select("line", "hash")), "hash")
    around = around.select("line", F.explode(groups).alias("g")).select("line", "g.*", F.lit(False).alias("near"))
    near = [within_bound(spark, variant_pairs(spark, words.filter("words is not null").select("line", "words")), words)]
    is_open = F.max(F.col("own") & ~F.col("near")).alias("open")
    for _ in range(ROUNDS):
        first = around.groupBy("group").agg(F.min("line").alias("earlier"), F.count("*").alias("size"), is_open)
        first = stored(spark, first.filter("size > 1 and open").drop("open"), "earliest-by-group")
        others = around.join(sized(first, most=FEW), "group").filter("earlier < line")
        found = within_bound(spark, others.filter("own and not near"), words)
        near.append(found)
        # Groups of two are settled now. Lines found near stay as partners of later ones.
        others = others.filter("size > 2").select("line", "group", "own", "near")
        others = others.join(sized(found.withColumn("now", F.lit(True))), "line", "left")
        around = stored(spark, others.withColumn("near", F.col("near") | F.col("now").isNotNull()).drop("now"), "lines-left")

    groups = around.groupBy("group").agg(F.count("*").alias("size"), is_open)
    groups = stored(spark, groups.filter("size > 1 and open").drop("open"), "open-groups")
    # In small groups every line still open meets all earlier ones.
    small = around.join(sized(groups.filter(F.col("size") <= SMALL)), "group")
    pairs = small.filter("own and not near").join(small.select("group", F.col("line").alias("earlier")), "group").filter("earlier < line")
    near.append(within_bound(spark, pairs, words))

    # What is left of large groups meets by the rarest runs.
    large = around.join(sized(groups.filter(F.col("size") > SMALL)), "group", "semi")
    unsettled = stored(spark, large.select("line", "near").distinct(), "open-lines")
    runs = rare_runs(spark, words.join(sized(unsettled), "line", "semi")).join(sized(unsettled), "line")
    runs = runs.select("line", "near", "n", "runs", F.explode("runs").alias("run"))
    sooner = runs.select(F.col("run").alias("met"), F.col("line").alias("earlier"), F.col("n").alias("m"), F.col("runs").alias("others"))
    alike = (F.col("earlier") < F.col("line")) & (F.abs(F.col("n") - F.col("m")) <= F.greatest("n", "m") / WORDS_PER_EDIT)
    # Lines that share several runs meet by the first of them only.
    once = F.col("run") == F.get(F.array_intersect("runs", "others"), F.lit(0))
    pairs = runs.filter("not near").join(sooner, (F.col("run") == F.col("met")) & alike & once)
    near = stored(spark, reduce(DataFrame.union, [*near, within_bound(spark, pairs, words)]).distinct(), "near-copies")
    return chosen.join(sized(near), "line", "semi").select(F.col("hash").alias("line"), "place")


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, min_words: int = 1) -> DataFrame:
    """Keep the earliest of equal and nearly equal lines; return ``row, text, n_lines, n_removed``.

    ``row`` holds all columns of ``docs`` as they came, ``text`` the lines that stay. A line goes if
    an earlier one (by ``doc_id``, then line number) has the same words, letter case and
    punctuation aside, or differs from it by few inserted, deleted or replaced words: one, or one
    in twenty words of the longer line. Lines of fewer than five words only go as equal ones, those
    of fewer than ``min_words``, such as blank lines, always stay. Null texts stay null; rows that
    repeat an id and text are one document and keep the same lines.
    """
    lines = text_lines(docs).select(*PLACE, normal_words(F.col("text")).alias("words"))
    n = F.size("words")
    halves = F.when(n.between(NEAR, 2 * WORDS_PER_EDIT - 1), half_keys(F.col("words"))).otherwise(F.array())
    keys = F.concat(halves, F.when(n >= LONG, marks(F.col("words"))).otherwise(F.array()))
    lines = lines.select(*PLACE, n.alias("n"), F.xxhash64("words").alias("line"), F.array_distinct(keys).alias("keys"))
    lines = stored(spark, lines, "lines").filter(F.col("n") >= min_words)

    # Most lines come once. Only the others are gathered with their places and keys.
    often = lines.groupBy("line").agg(F.count("*").alias("times")).filter("times > 1").select("line")
    often = sized(stored(spark, often, "lines-held-often"))
    once = lines.join(often, "line", "anti").select("line", F.struct(*PLACE).alias("place"), F.lit(1).alias("times"), "n", "keys")
    first = F.min(F.struct(*PLACE)).alias("place")
    gathered = lines.join(often, "line", "semi").groupBy("line")
    gathered = gathered.agg(first, F.count("*").alias("times"), F.max("n").alias("n"), F.any_value("keys").alias("keys"))
    distinct = stored(spark, once.union(gathered), "distinct-lines")
    near = near_repeats(spark, docs, distinct).withColumn("near", F.lit(True))
    # A line that is both repeated and a near copy comes twice here, which takes no more lines away.
    repeated = distinct.filter("times > 1").select("line", "place", F.lit(False).alias("near")).union(near)
    repeated = stored(spark, repeated, "repeated-lines")

    gone = lines.select(*PLACE, "line").join(repeated, "line").filter(F.col("near") | ~F.struct(*PLACE).eqNullSafe(F.col("place")))
    gone = gone.groupBy("doc_id", "text_hash").agg(F.sort_array(F.collect_set("line_no")).alias("at"))
    gone = gone.select(F.struct("doc_id", "text_hash").alias("document"), F.size("at").alias("n_removed"), line_marks(F.col("at")).alias("gone"))
    gone = stored(spark, gone, "removed-lines")

    rows = docs.select(F.struct("*").alias("row"))
    document = F.struct(F.col("row.doc_id").alias("doc_id"), F.xxhash64("row.text").alias("text_hash"))
    found = rows.join(sized(gone, "gone", 5_000_000), document.eqNullSafe(F.col("document")), "left")
    return found.select(
        "row",
        F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(without_lines(F.col("row.text"), F.col("gone"))).alias("text"),
        F.coalesce(F.length("row.text") - F.length(F.replace("row.text", F.lit("\n"), F.lit(""))) + 1, F.lit(0)).alias("n_lines"),
        F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
    )


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the text that is left of it, its lines and how many went."""
    found = remove_repeated_lines(spark, documents(spark, tables_dir))
    return found.select("row.doc_id", "text", "n_lines", "n_removed")
