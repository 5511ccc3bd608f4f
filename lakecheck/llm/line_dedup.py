"""Repeated and nearly repeated lines: a segment-partition join on edit distance.

If two lines differ by at most ``k`` edits and one is cut into ``k + 1`` segments, the other holds
at least one segment unchanged, at nearly the same place.  So every line is indexed under its
segments, and looks up the few substrings where a segment of an equally long or slightly shorter
line could sit.  Lines that meet are compared with a banded, bit-parallel edit distance.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakecheck.operators.components import connected_components
from lakecheck.session import scratch_path

MAX_EDITS = 2
MIN_CHARS = 24


def segment_probes(edits: int, shorter_by: int) -> list[tuple[int, int]]:
    """``(segment, shift)`` pairs to look up for lines that are shorter by some characters: a shift
    is possible only if the edits before and after the segment can explain it."""
    out = []
    for segment in range(edits + 1):
        after = edits - segment
        out += [(segment, shift) for shift in range(max(-segment, shorter_by - after), min(segment, shorter_by + after) + 1)]
    return out


def segment_keys(line: Column, length: Column, edits: int) -> Column:
    """``array<struct<key, own>>``: where a line is indexed (``own``) and what it looks up."""
    parts = edits + 1
    keys = []
    for shorter_by in range(edits + 1):
        other = length - shorter_by
        base = F.floor(other / parts).cast("int")
        short_parts = parts - other % parts
        for segment, shift in segment_probes(edits, shorter_by):
            start = base * segment + F.greatest(F.lit(0), F.lit(segment) - short_parts)
            size = base + F.when(F.lit(segment) >= short_parts, 1).otherwise(0)
            text = F.substr(line, (start + shift + 1).cast("int"), size.cast("int"))
            keys.append(F.struct(
                F.xxhash64(F.lit(segment), other, text).alias("key"), F.lit(shorter_by == 0 and shift == 0).alias("own")
            ))
    return F.array(*keys)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def without_common_start(pair: Column) -> Column:
    """A struct of two texts ``a`` and ``b`` without the characters both start with, found by halving."""
    steps = F.array(*(F.lit(1 << power) for power in range(20, -1, -1)))
    shared = F.aggregate(steps, F.lit(0), lambda known, step: F.when(
        (F.length(pair["a"]) >= known + step) & (F.left(pair["a"], known + step) == F.left(pair["b"], known + step)), known + step
    ).otherwise(known))
    return let(shared, lambda size: F.struct(
        F.substr(pair["a"], size + 1).alias("a"), F.substr(pair["b"], size + 1).alias("b")
    ))


def near_equal(a: Column, b: Column, edits: int) -> Column:
    """Whether two texts are within some edits; only the part between the first and last
    difference is compared, which has the same distance."""
    def reversed_pair(pair: Column) -> Column:
        return F.struct(F.reverse(pair["a"]).alias("a"), F.reverse(pair["b"]).alias("b"))

    def compare(pair: Column) -> Column:
        longer = F.length(pair["a"]) >= F.length(pair["b"])
        ordered = F.when(longer, pair).otherwise(F.struct(pair["b"].alias("a"), pair["a"].alias("b")))
        return let(ordered, lambda two: F.when(F.length(two["b"]) == 0, F.length(two["a"])).otherwise(edit_distance(two["a"], two["b"], edits)))

    rest = let(F.struct(a.alias("a"), b.alias("b")), without_common_start)
    return let(let(let(rest, reversed_pair), without_common_start), compare) <= edits


def edit_distance(longer: Column, shorter: Column, edits: int) -> Column:
    """Edit distance of two lines whose lengths differ by at most ``edits``; exact up to ``edits``.

    Column by column of the comparison table, the cells within ``edits`` of the diagonal are one
    small number whose bits say where the distance rises or falls (``vp``, ``vn``).  A few bit
    operations give the next column, and one bit says whether the last cell's diagonal grew.
    """
    width = 2 * edits + 1
    mask = (1 << width) - 1

    def column(rows: Column, gap: Column, state: Column, step: Column) -> Column:
        letter, place = step["letter"], step["place"]
        equal = sum(
            (F.when(F.get(rows, place + (bit - edits)) == letter, F.lit(1 << bit)).otherwise(F.lit(0)) for bit in range(1, width)),
            F.when(F.get(rows, place - edits) == letter, F.lit(1)).otherwise(F.lit(0)),
        )
        vp, vn = state["vp"], state["vn"]

        def after(zero: Column) -> Column:
            rise = vn.bitwiseOR(F.bitwise_not(zero.bitwiseOR(vp))).bitwiseAND(F.lit(mask))
            fall = zero.bitwiseAND(vp)
            below = F.shiftright(zero, 1)
            return F.struct(
                fall.bitwiseOR(F.bitwise_not(below.bitwiseOR(rise))).bitwiseAND(F.lit(mask)).alias("vp"),
                below.bitwiseAND(rise).alias("vn"),
                (state["distance"] + 1 - F.call_function("shiftright", zero, gap + edits).bitwiseAND(F.lit(1))).alias("distance"),
            )

        return let(
            equal,
            lambda x: let(
                (x.bitwiseAND(vp) + vp).bitwiseXOR(vp).bitwiseOR(x).bitwiseOR(vn).bitwiseAND(F.lit(mask)), after
            ),
        )

    letters = F.split(shorter, "")
    steps = F.transform(letters, lambda letter, place: F.struct(letter.alias("letter"), place.alias("place")))
    first = F.lit(mask & ~((1 << edits) - 1)).alias("vp")
    return let(F.split(longer, ""), lambda rows: let(F.length(longer) - F.length(shorter), lambda gap: F.aggregate(
        steps, F.struct(first, F.lit(0).alias("vn"), gap.alias("distance")),
        lambda state, step: column(rows, gap, state, step), lambda state: state["distance"],
    )))


def pair_sketch(line: Column) -> Column:
    """64 bits: which of 64 bins hold an odd number of the line's letter pairs.  One edit removes and
    adds at most four letter pairs, so it turns at most four bits."""
    def bins(letters: Column) -> Column:
        return F.transform(letters, lambda letter, place: F.call_function(
            "shiftleft", F.lit(1).cast("long"), F.pmod(F.hash(letter, F.get(letters, place + 1)), F.lit(64)).cast("int")
        ))

    return F.aggregate(let(F.split(line, ""), bins), F.lit(0).cast("long"), lambda known, bit: known.bitwiseXOR(bit))


def line_classes(lines: DataFrame, max_edits: int = MAX_EDITS, min_chars: int = MIN_CHARS) -> DataFrame:
    """``(hash, class)`` for lines with a near-equal other one; ``lines`` has ``hash`` and ``line``.

    Very many lines can share a segment and still differ elsewhere, so the join on segments also
    compares sketches and returns only the few pairs whose sketches allow a near-equal pair.
    """
    spark = lines.sparkSession
    sized = lines.select("hash", "line", F.length("line").alias("length"))
    keys = (
        sized.where(F.col("length") >= min_chars)
        .select("hash", F.explode(segment_keys(F.col("line"), F.col("length"), max_edits)).alias("at"))
        .select("hash", "at.*").repartition("key")
    )
    shared = (
        keys.groupBy("key").agg(F.min("hash").alias("low"), F.max("hash").alias("high"), F.max("own").alias("any_own"))
        .where("low <> high and any_own").select("key")
    )
    path = scratch_path(spark, "line-segments")
    keys.join(shared, "key").distinct().write.parquet(path)
    met = spark.read.schema("key long, hash long, own boolean").parquet(path)
    texts_path = scratch_path(spark, "line-texts")
    (
        lines.join(met.select("hash").distinct(), "hash", "left_semi").groupBy("hash").agg(F.min("line").alias("line"))
        .withColumn("sketch", pair_sketch(F.col("line"))).write.parquet(texts_path)
    )
    texts = spark.read.schema("hash long, line string, sketch long").parquet(texts_path)
    met = met.join(texts.select("hash", "sketch"), "hash")
    one = met.where("own").select("key", F.col("hash").alias("one"), F.col("sketch").alias("sketch_one"))
    two = met.select(F.col("key").alias("key_two"), F.col("hash").alias("two"), F.col("sketch").alias("sketch_two"))
    alike = F.bit_count(F.col("sketch_one").bitwiseXOR(F.col("sketch_two"))) <= 4 * max_edits
    pairs = one.join(two, (F.col("key") == F.col("key_two")) & (F.col("one") != F.col("two")) & alike).select(
        F.least("one", "two").alias("one"), F.greatest("one", "two").alias("two")
    ).distinct()
    both = (
        pairs.join(texts.select(F.col("hash").alias("one"), F.col("line").alias("a")), "one")
        .join(texts.select(F.col("hash").alias("two"), F.col("line").alias("b")), "two")
    )
    near = both.where(F.abs(F.length("a") - F.length("b")) <= max_edits).where(near_equal(F.col("a"), F.col("b"), max_edits))
    return connected_components(near, "one", "two", "line-classes").select(F.col("node").alias("hash"), F.col("component").alias("class"))


def dedupe_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_edits: int = MAX_EDITS, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Keep the first of all equal or nearly equal lines of a corpus.

    Lines are compared without white space around them; blank lines stay.  Lines of at least
    ``min_chars`` characters are nearly equal up to ``max_edits`` edits, shorter ones only if equal.
    Classes are connected: of a chain of near-equal lines one stays, the first in order of id and
    place.  Returns the id, ``n_lines``, ``n_dropped`` and the remaining ``text``.

    A null text stays null and has no lines.  Rows that share an id and a text are treated alike;
    lines of rows without an id come first.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("body"), F.xxhash64(text_col).alias("version"))
    lines = rows.select("id", "version", F.posexplode(F.split("body", "\n")).alias("place", "raw")).select(
        "id", "version", "place", F.btrim("raw", F.lit(" \t\r")).alias("line")
    ).where("line <> ''").withColumn("hash", F.xxhash64("line"))
    classes = line_classes(lines.select("hash", "line"), max_edits, min_chars)
    placed = lines.select("id", "version", "place", "hash").join(classes, "hash", "left").select(
        "id", "version", "place", F.coalesce("class", "hash").alias("class")
    )
    path = scratch_path(spark, "line-places")
    placed.write.parquet(path)
    placed = spark.read.schema(placed.schema).parquet(path)
    first = placed.groupBy("class").agg(
        F.min(F.struct("id", "version", "place")).alias("first"), F.count("*").alias("n")
    ).where("n > 1")
    dropped = (
        placed.join(first, "class").where(~F.struct("id", "version", "place").eqNullSafe(F.col("first")))
        .groupBy("id", "version").agg(F.collect_set("place").alias("gone"))
    )
    gone = F.coalesce("gone", F.array().cast("array<int>"))
    kept = F.filter(F.split("body", "\n"), lambda line, place: ~F.array_contains(gone, place))
    same = (rows["id"].eqNullSafe(dropped["id"])) & (rows["version"] == dropped["version"])
    return rows.join(dropped, same, "left").select(
        rows["id"].alias(id_col), F.coalesce(F.size(F.split("body", "\n")), F.lit(0)).alias("n_lines"),
        F.size(gone).alias("n_dropped"), F.array_join(kept, "\n").alias("text"),
    )
