"""Removing lines that repeat an earlier line, exactly or but for one word.

Exact repeats go whatever their length, and so do those of scripts without spaces.
Two longer lines are near if replacing, inserting or deleting one word turns one into the
other. Then a deletion makes them equal: each line emits what is left without each
of its words, and itself. Equal variants find the earliest line by a minimum, which
is combined before the shuffle, so a line that a third of all documents carry stays
cheap. Only lines that share a half with another line can have near ones, and only
those emit variants. DataFrame functions do all the work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlake.session import shared_root

#: In lines with fewer words one changed word is too much of the line: only exact repeats of them go.
MIN_WORDS = 5
#: Lines of nothing but these are blank. They separate paragraphs, and stay.
BLANKS = " \t\x0b\x0c\r"
#: More lines than a text can have.
LINES = 1 << 31


def without(line: str, n: str, k: str) -> Column:
    """The line of ``n`` words but for its ``k``-th, counted from 1; all of it if ``k`` is 0."""
    before = f"if({k} > 1, substring_index({line}, ' ', {k} - 1), NULL)"
    behind = f"if({k} < {n}, substring_index({line}, ' ', {k} - {n}), NULL)"
    return F.expr(f"if({k} = 0, {line}, concat_ws(' ', {before}, {behind}))")


def half_keys() -> Column:
    """Hashes of the first and last words, about half of them, of a line ``content`` of ``n`` words.

    A line of 2k words takes k and k - 1 of them, one of 2k + 1 words takes k. Lines
    whose lengths differ by one at most then share a number, and one changed word
    leaves the first or the last so many alone. Lines under ``MIN_WORDS`` have none.
    """

    def ends(size):
        return f"xxhash64(1, substring_index(content, ' ', {size})), xxhash64(2, substring_index(content, ' ', -{size}))"

    half, less = "int(n div 2)", "int(n div 2 - 1)"
    keys = F.expr(f"if(n % 2 = 1, array({ends(half)}), array({ends(half)}, {ends(less)}))")
    return F.when(F.col("n") >= MIN_WORDS, keys).otherwise(F.array().cast("array<bigint>"))


def place_type(rows: DataFrame) -> str:
    """A number type that holds the place of every line: 64 bits do for ids of up to 32."""
    least, most = rows.agg(F.min("id"), F.max("id")).first()
    return "bigint" if least is None or -(1 << 32) <= least and most < 1 << 32 else "decimal(30,0)"


def place_of(kind: str) -> Column:
    """A line's place as one number: smaller means earlier. Spark combines its minimum in a hash table."""
    id = F.col("id").cast("bigint" if kind == "bigint" else "decimal(19,0)")
    lines = F.lit(LINES).cast("bigint" if kind == "bigint" else "decimal(10,0)")
    return (id * lines + F.col("number")).cast(kind)


def number_at(place: str) -> Column:
    return F.expr(f"int(pmod({place}, {LINES}))")


def id_at(place: str) -> Column:
    return F.expr(f"bigint(({place} - pmod({place}, {LINES})) / {LINES})")


def lines_of(rows: DataFrame, kind: str) -> DataFrame:
    """Each line of ``text`` that isn't blank: its place, content, number of words, and two hashes that name it.

    With a column ``numbers``, only the lines of those numbers.
    """
    lines = rows.select("*", F.posexplode(F.split("text", "\n")).alias("number", "content"))
    if "numbers" in rows.columns:
        lines = lines.where("array_contains(numbers, number)")
    return lines.where(F.ltrim("content", F.lit(BLANKS)) != "").select(
        place_of(kind).alias("place"),
        F.xxhash64("content").alias("line"),
        F.hash("content").alias("check"),
        "content",
        F.expr("octet_length(content) - octet_length(replace(content, ' ')) + 1").alias("n"),
    )


def variants_of(lines: DataFrame) -> DataFrame:
    """A hash of each line without each of its words in turn: ``place``, ``dropped`` (0: none) and ``variant``.

    A variant's hash joins those of its words and their places in it. Running totals
    give it for all words of a line at once, so that long lines cost no more per word.
    """
    line = Window.partitionBy("place", "line", "check")
    so_far = line.orderBy("k")
    words = lines.select("place", "line", "check", F.posexplode(F.split("content", " ")).alias("k", "word"))
    hashed = words.withColumns({"here": F.expr("xxhash64(k, word)"), "moved": F.expr("xxhash64(k - 1, word)")})
    totals = hashed.select(
        "place",
        "k",
        F.bit_xor("here").over(so_far).bitwiseXOR(F.col("here")).alias("before"),
        F.bit_xor("moved").over(so_far).bitwiseXOR(F.bit_xor("moved").over(line)).alias("behind"),
        F.bit_xor("here").over(line).alias("whole"),
    )
    without_k = F.expr("struct(k + 1 AS dropped, before ^ behind AS variant)")
    whole = F.expr("struct(0 AS dropped, whole AS variant)")
    return totals.select(
        "place", F.inline(F.when(F.col("k") == 0, F.array(whole, without_k)).otherwise(F.array(without_k)))
    )


def repeated_lines(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id`` and the lines that ``repeats`` an earlier line: their ``number`` (from 0) and a hash, ``line``.

    Lines end at ``\\n`` and have words between single spaces. Earlier means a smaller
    id, or the same id and a smaller line number. A line goes if any earlier line is
    equal or, from ``MIN_WORDS`` words on, near, whether or not that one stays. Blank
    lines are no repeats. Documents without such lines, and
    rows with a NULL id or text, are absent.
    """
    shared_root(docs.sparkSession)
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text")).where("id IS NOT NULL AND text IS NOT NULL")
    kind = place_type(rows)
    lines = lines_of(rows, kind)
    distinct = (
        lines.groupBy("line", "check", half_keys().alias("halves"))
        .agg(F.min("place").alias("first"), F.count("*").alias("copies"))
        .checkpoint()
    )

    halves = distinct.select("line", "first", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.min("line").alias("a"), F.max("line").alias("b")).where("a <> b")
    maybe = halves.join(shared.select("half"), "half").select("first").distinct()
    wanted = maybe.groupBy(id_at("first").alias("id")).agg(F.collect_list(number_at("first")).alias("numbers"))
    candidates = lines_of(rows.join(wanted, "id"), kind).dropDuplicates(["place", "line", "check"]).checkpoint()

    # Few variants belong to several lines: all that follows handles those alone.
    variants = variants_of(candidates)
    ends = variants.groupBy("variant").agg(F.min("place").alias("a"), F.max("place").alias("b")).where("a < b")
    variants = variants.join(ends.select("variant"), "variant").checkpoint()
    # Lines that lack the same word of one variant differ by a replacement; a whole
    # line differs from all variants equal to it by an insertion or deletion.
    by_word = variants.groupBy("variant", "dropped").agg(F.min("place").alias("least"))
    by_variant = by_word.groupBy("variant").agg(
        F.min("least").alias("any"),
        F.min_by("dropped", "least").alias("any_dropped"),
        F.min(F.when(F.col("dropped") == 0, F.col("least"))).alias("whole"),
    )
    near = (
        variants.join(by_variant, "variant")
        .join(by_word, ["variant", "dropped"])
        .withColumn("earlier", F.when(F.col("dropped") == 0, F.col("any")).otherwise(F.least("least", "whole")))
        .where("earlier < place")
        .withColumn(
            "earlier_dropped",
            F.when(F.col("dropped") == 0, F.col("any_dropped"))
            .when(F.col("earlier") == F.col("whole"), 0)
            .otherwise(F.col("dropped")),
        )
        .select("place", "dropped", "earlier", "earlier_dropped")
    )
    texts = candidates.select(
        F.col("place").alias("earlier"), F.col("content").alias("earlier_content"), F.col("n").alias("earlier_n")
    )
    same = without("content", "n", "dropped") == without("earlier_content", "earlier_n", "earlier_dropped")
    near = near.join(candidates, "place").join(texts, "earlier").where(same).select("line", "check").distinct()

    repeats = (
        distinct.select("line", "check", "first", "copies")
        .join(near.withColumn("near", F.lit(True)), ["line", "check"], "left")
        .where("near OR copies > 1")
    )
    return (
        lines.select("line", "check", "place")
        .join(repeats, ["line", "check"])
        .where("near OR place > first")
        .groupBy(id_at("place").alias(id))
        .agg(F.sort_array(F.collect_set(F.struct(number_at("place").alias("number"), "line"))).alias("repeats"))
    )


def remove_repeated_lines(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without lines that repeat an earlier one; all other columns and lines stay.

    A document may keep an empty text. Rows with a NULL id or text stay as they are. Rows that
    share an id are read as one document's lines side by side: equal lines at equal
    places stay in all of them, others as if the rows were different documents.
    """
    found = repeated_lines(docs, id, text).select(F.col(id).alias("\x01id"), F.col("repeats").alias("\x01repeats"))
    repeats = F.col("\x01repeats")
    # Most lines stay; their numbers say so, and only the others are hashed.
    kept = F.filter(
        F.split(text, "\n"),
        lambda line, k: ~(F.array_contains(repeats["number"], k) & F.array_contains(repeats, F.struct(k.alias("number"), F.xxhash64(line).alias("line")))),
    )
    clean = F.when(repeats.isNull(), F.col(text)).otherwise(F.array_join(kept, "\n"))
    return docs.join(found, docs[id] == F.col("\x01id"), "left").withColumn(text, clean).select(*docs.columns)
