"""Remove lines that repeat an earlier line of the corpus, give or take one edit.

Two lines within one edit (a character replaced, added or left out) agree in one
of two halves, so each line is split into threshold-plus-one = two segments and
looked up by length and segment: for its own length, and as the longer line of a
pair for the length below. Lines that meet are compared by a banded bit-parallel
edit distance. Where many different lines share a segment, they are not paired.
What is left of them is split again by the same rule, until the groups are small
or differ in one place only; such a group is linked to one of its lines. Equal
lines count once throughout. Short lines are only compared for equality, and go if
many documents have them. Everything is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termsift.llm.quality import bind
from termsift.llm.tables import connected_components, look_up, stored

MIN_CHARS = 30
# Shorter lines are boilerplate, not prose that happens to agree, if so many documents have them.
SHORT_LINE_DOCS = 10
# Groups up to this size are compared pair by pair.
SMALL_GROUP = 12
# Parts in which a pair is looked over for its edit before the exact distance.
LOOK_PARTS = 8


def within_edits(a: Column, b: Column, edits: int) -> Column:
    """Whether the edit distance of two strings is at most ``edits``.

    Only the cells within ``edits`` of the diagonal are computed, a column at a
    time: their differences from row to row are the bits of two numbers.
    """
    width = 2 * edits + 1
    ones, low = (1 << width) - 1, 1 << (width - 1)

    def distance(s: Column) -> Column:
        m, n = F.size(s["a"]), F.size(s["b"])

        def inverted(x: Column) -> Column:
            return F.lit(ones).bitwiseXOR(x.bitwiseAND(F.lit(ones)))

        def step(state: Column, j: Column) -> Column:
            # Bit i is row j - edits + i; the lowest row of the band is the top bit.
            match = F.lit(0)
            for i in range(width):
                row = j - edits + i
                same = (row >= 1) & (F.get(s["a"], row - 1) == F.get(s["b"], j - 1))
                match = match + F.when(same, 1 << i).otherwise(0)

            def moved(match: Column) -> Column:
                up, down = state["up"], state["down"]
                carried = (match.bitwiseAND(up) + up).bitwiseXOR(up)
                return carried.bitwiseOR(match).bitwiseOR(down).bitwiseAND(F.lit(ones))

            def after(straight: Column) -> Column:
                up, down = state["up"], state["down"]
                right_up = down.bitwiseOR(inverted(straight.bitwiseOR(up)))
                right_down = straight.bitwiseAND(up)
                shifted = F.shiftright(straight, 1)
                # Down the lower edge of the band to the last row, then along that row.
                on_edge = j + edits <= m
                bit = F.call_function("shiftright", F.lit(low), F.greatest(j + edits - m, F.lit(0)))
                change = F.when(on_edge, F.when(straight.bitwiseAND(F.lit(low)) != 0, 0).otherwise(1)).otherwise(
                    F.when(right_up.bitwiseAND(bit) != 0, 1).when(right_down.bitwiseAND(bit) != 0, -1).otherwise(0)
                )
                return F.struct(
                    right_down.bitwiseOR(inverted(shifted.bitwiseOR(right_up))).alias("up"),
                    shifted.bitwiseAND(right_up).alias("down"),
                    (state["cost"] + change).alias("cost"),
                )

            return bind(bind(match, moved), after)

        # Column 0 grows by one a row from row 0 on.
        start = F.struct(F.lit(ones ^ ((1 << edits) - 1)).alias("up"), F.lit(0).alias("down"), F.lit(edits).alias("cost"))
        run = F.aggregate(F.when(n > 0, F.sequence(F.lit(1), n)).otherwise(F.array().cast("array<int>")), start, step)["cost"]
        # Rows above the band's lower edge at column 0 exist only if the string is long enough.
        return F.when(F.abs(m - n) > edits, False).when(m <= edits, F.levenshtein(F.array_join(s["a"], ""), F.array_join(s["b"], "")) <= edits).otherwise(run <= edits)

    chars = F.struct(F.regexp_extract_all(a, F.lit("(?s)."), F.lit(0)).alias("a"), F.regexp_extract_all(b, F.lit("(?s)."), F.lit(0)).alias("b"))
    return bind(chars, distance)


def _same_but_for_a_part(a: Column, b: Column, size: Column) -> Column:
    """Whether two strings agree outside one of LOOK_PARTS equal parts of ``size``, the shorter length."""
    agree = F.lit(False)
    for part in range(LOOK_PARTS):
        first = F.floor(size * part / LOOK_PARTS).cast("int")
        last = size - F.floor(size * (part + 1) / LOOK_PARTS).cast("int")
        agree = agree | ((F.left(a, first) == F.left(b, first)) & (F.right(a, last) == F.right(b, last)))
    return agree


def _lines(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``doc, pos, line, text`` of every line that is not blank; ``line`` identifies its text."""
    lines = df.select(F.col(id_col).alias("doc"), F.posexplode(F.split(F.col(text_col).cast("string"), "\n")).alias("pos", "text"))
    lines = lines.withColumn("text", F.btrim("text", F.lit(" \t\r\x0b\x0c"))).where("text <> ''")
    return lines.withColumn("line", F.unhex(F.md5("text")))


def _segment_keys(text: Column) -> Column:
    """Hashes of both halves, for the line's own length and the one below."""

    def halves(size: Column) -> list[Column]:
        first = F.floor(size / 2).cast("int")
        return [F.xxhash64(size, F.lit(0), F.left(text, first)), F.xxhash64(size, F.lit(1), F.right(text, size - first))]

    return F.array(*halves(F.length(text)), *halves(F.length(text) - 1))


def _split(groups: DataFrame) -> DataFrame:
    """Deal the lines of each group out by either half of what they may differ in.

    ``size`` is that part's length in the shorter lines; a longer line has one
    character more. At size 1 the halves are one character and nothing.
    """
    size, rest = F.col("size"), F.col("rest")
    first = F.greatest(F.floor(size / 2), F.lit(1)).cast("int")
    last = F.when(size > 1, size - first).otherwise(1)

    def half(mark: str, part: Column, rest: Column, size: Column) -> Column:
        return F.struct(F.md5(F.concat("key", F.lit(mark), part)).alias("key"), rest.alias("rest"), size.cast("int").alias("size"))

    length = F.length(rest)
    halves = F.array(
        half("<", F.left(rest, first), F.substring(rest, first + 1, length), size - first),
        half(">", F.right(rest, last), F.left(rest, length - last), size - last),
    )
    return groups.select("line", F.explode(halves).alias("h")).select("line", "h.*")


def _meeting(groups: DataFrame) -> DataFrame:
    """Rows whose group holds another line, one of the shorter length included; adds ``lines``."""
    short = F.length("rest") == F.col("size")
    counts = groups.groupBy("key").agg(F.count("*").alias("lines"), F.max(short).alias("short")).where("lines > 1 and short")
    return groups.join(counts.select("key", "lines"), "key")


def near_lines(texts: DataFrame) -> DataFrame:
    """``a, b`` links between lines within one edit, enough to connect all that are.

    ``texts`` has every different line once, as ``line`` and ``text``.
    """
    sizes = F.explode(F.array(F.length("text"), F.length("text") - 1)).alias("size")
    groups = texts.select("line", F.col("text").alias("rest"), sizes).withColumn("key", F.col("size").cast("string"))
    links = None
    while True:
        groups = stored(_meeting(_split(groups)), "line_dedup")
        small = groups.where(F.col("lines") <= SMALL_GROUP)
        a, b = small.alias("a"), small.alias("b")
        pairs = a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.line") < F.col("b.line")) & _same_but_for_a_part(F.col("a.rest"), F.col("b.rest"), F.col("a.size")))
        found = pairs.where(within_edits(F.col("a.rest"), F.col("b.rest"), 1)).select(F.col("a.line").alias("a"), F.col("b.line").alias("b"))
        large = groups.where(F.col("lines") > SMALL_GROUP)
        # Lines that differ in one character at one place are all within one edit of each other.
        one_place = F.when(F.col("size") == 0, F.col("key")).when((F.col("size") == 1) & (F.length("rest") == 1), F.concat("key", F.lit("=")))
        last = large.select("line", one_place.alias("key")).where("key is not null")
        hubs = last.groupBy("key").agg(F.min("line").alias("hub"))
        found = found.union(last.join(hubs, "key").where("line <> hub").select("line", "hub"))
        found = stored(found.distinct(), "line_dedup")
        links = found if links is None else links.union(found)
        groups = large.where("size > 0").select("line", "rest", "size", "key")
        if groups.isEmpty():
            return links


def deduplicate_lines(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = MIN_CHARS, short_line_docs: int = SHORT_LINE_DOCS) -> DataFrame:
    """Every row without the lines that repeat an earlier line of the corpus.

    Lines are compared without white space at their ends. Equal lines and lines
    within one edit are linked; of all that links connect, the line with the
    smallest document id and position stays. Lines under ``min_chars`` characters
    go only as exact copies of a line that at least ``short_line_docs`` documents
    have; blank lines always stay. Adds the struct ``lines`` with ``n_lines, n_removed``; a column of
    that name is replaced. Null texts stay null and have no lines. Repeated rows
    lose the same lines; a null id comes before all others.
    """
    lines = _lines(df, id_col, text_col)
    long = F.length("text") >= min_chars
    seen = stored(lines.select("doc", "pos", "line", F.when(long, _segment_keys(F.col("text"))).alias("keys")), "line_dedup")
    keys = seen.select(F.explode("keys").alias("key"), F.xxhash64("line").alias("h"))
    met = keys.groupBy("key").agg(F.min("h").alias("low"), F.max("h").alias("high")).where("low < high")
    meeting = seen.select("line", F.explode("keys").alias("key")).join(met.select("key"), "key", "left_semi").select("line").distinct()
    # One text per line first, so that a frequent line is merged before it is sent.
    texts = lines.groupBy("line").agg(F.first("text").alias("text")).join(meeting, "line", "left_semi")
    near = connected_components(near_lines(stored(texts, "line_dedup")), "line_dedup").withColumnRenamed("node", "line")

    place = F.struct("doc", "pos")
    firsts = seen.where("keys is not null").groupBy("line").agg(F.min(place).alias("first"), F.count("*").alias("copies")).join(near, "line", "left")
    shared = F.coalesce("component", "line")
    earliest = firsts.where("component is not null").groupBy("component").agg(F.min("first").alias("earliest"))
    firsts = firsts.where("copies > 1 or component is not null").withColumn("component", shared).join(earliest, "component", "left")
    firsts = firsts.select("line", F.coalesce("earliest", "first").alias("first"))
    short = seen.where("keys is null").groupBy("line", "doc").agg(F.min("pos").alias("pos"))
    short = short.groupBy("line").agg(F.min(place).alias("first"), F.count("*").alias("docs")).where(F.col("docs") >= short_line_docs)
    firsts = firsts.union(short.select("line", "first"))
    repeats = look_up(seen.select("doc", "pos", "line"), firsts, "line", "doc", "inner").where(place > F.col("first"))
    gone = repeats.groupBy("doc").agg(F.collect_set("pos").alias("places")).select(F.struct("doc", "places").alias("lines"))

    rows = df.drop("lines").join(gone, F.col(id_col).eqNullSafe(F.col("lines.doc")), "left")
    all_lines = F.split(F.col(text_col).cast("string"), "\n")
    places = F.array_except(F.sequence(F.lit(0), F.size(all_lines) - 1), F.col("lines.places"))
    kept = F.array_join(bind(all_lines, lambda x: F.transform(places, lambda i: F.get(x, i))), "\n")
    counts = F.struct(
        F.coalesce(F.size(all_lines), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.size("lines.places"), F.lit(0)).cast("long").alias("n_removed"),
    )
    return rows.withColumns(
        {text_col: F.when(F.col("lines.places").isNull(), F.col(text_col)).otherwise(kept), "lines": counts}
    )
