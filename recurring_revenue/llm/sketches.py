"""Document fingerprints: bottom-k sketches of shingle hashes.

A sketch is the sorted array of the k smallest distinct hashes of a text's word
shingles. Sketches of parts merge into the sketch of the whole, and two of them
estimate how alike two texts are, how much of one lies in the other, and how
many distinct shingles a text has. Everything here is a column expression.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
SKETCH_SIZE = 128
# Text in a range of document ids, which one task sorts.
RANGE_CHARS = 32 << 20
HASHES = 2.0**64


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """An expression that uses a value several times and computes it once."""
    return F.transform(F.array(value), use)[0]


def sketch(text: Column, words: int = SHINGLE_WORDS, size: int = SKETCH_SIZE) -> Column:
    """Bottom-k sketch of a text. Words end at ASCII white space; fewer words
    than a shingle has are one shingle; a text without words has no hashes."""

    def shingles(w: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(w) - words, F.lit(0)))
        return F.when(F.size(w) > 0, F.transform(starts, lambda i: F.xxhash64(*[F.get(w, i + n) for n in range(words)])))

    split = F.filter(F.split(F.coalesce(text, F.lit("")), "[\\x20\\x09-\\x0D]+"), lambda w: w != "")
    hashes = F.coalesce(_bound(split, shingles), F.array().cast("array<bigint>"))
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, size)


def merged(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """The sketch of two parts together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, size)


def distinct_shingles(a: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated number of distinct shingles, exact below the sketch size."""
    reached = (F.element_at(a, size).cast("double") + HASHES / 2) / HASHES
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise((size - 1) / reached)


def resemblance(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated share of common shingles among all of two texts, from 0 to 1;
    two texts without words are alike."""

    def shared(both: Column) -> Column:
        common = F.array_intersect(F.array_intersect(both, a), b)
        return F.when(F.size(both) == 0, F.lit(1.0)).otherwise(F.size(common) / F.size(both))

    return _bound(merged(a, b, size), shared)


def containment(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated share of the first text's shingles that the second has."""
    alike, n_a, n_b = resemblance(a, b, size), distinct_shingles(a, size), distinct_shingles(b, size)
    return F.when(n_a == 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), alike * (n_a + n_b) / (1 + alike) / n_a))


def as_text(a: Column) -> Column:
    """A sketch as a string of 16 hexadecimal digits for each hash."""
    return F.lower(F.array_join(F.transform(a, lambda h: F.lpad(F.hex(h), 16, "0")), ""))


def with_next(docs: DataFrame, id_col: str, columns: Callable[[DataFrame, Window], DataFrame]) -> DataFrame:
    """Apply `columns` to documents split into ranges of ids, given a window in
    which each is followed by the next one by id, the last by the first of all.

    Ranges hold about as many documents each, and there are as many ranges as
    the texts need, so a task stays as small as it is when the table grows. The
    first document of a range is
    also put behind the range before it, marked `borrowed`; those rows are
    dropped again at the end.
    """
    chars = docs.agg(F.sum("n_chars")).first()[0] or 0
    n = max(1, -(-chars // RANGE_CHARS))
    shares = F.array(*[F.lit(i / n) for i in range(1, n)]) if n > 1 else F.array(F.lit(0.5))
    bounds = docs.agg(F.percentile_approx(id_col, shares, 20 * n)).first()[0] or []
    limits = F.array(*[F.lit(b) for b in sorted(set(bounds))]).cast(f"array<{docs.schema[id_col].dataType.simpleString()}>")
    numbered = docs.withColumn("range", F.size(F.filter(limits, lambda b: b <= F.col(id_col))))

    ranges = numbered.groupBy("range").agg(F.min(id_col).alias("first_id"))
    order = Window.orderBy("range")
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = F.coalesce(F.lag("range").over(order), F.max("range").over(everything))
    firsts = F.broadcast(ranges.select("first_id", before.alias("before")))  # a row for each range

    placed = numbered.join(firsts, F.col(id_col) == F.col("first_id"), "left")
    own = F.struct(F.col("range"), F.lit(False).alias("borrowed"))
    lent = F.struct(F.col("before").alias("range"), F.lit(True).alias("borrowed"))
    copies = F.when(F.col("before").isNull(), F.array(own)).otherwise(F.array(own, lent))
    placed = placed.withColumn("at", F.explode(copies)).drop("range", "first_id", "before").select("*", "at.*").drop("at")
    follow = Window.partitionBy("range").orderBy("borrowed", id_col)
    return columns(placed, follow).where("not borrowed").drop("borrowed", "range")


def compare_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every whole text and an edited copy of it, whose second half
    is replaced by as much of the next document's beginning.

    Returns the id column, n_chars, edited_sha256, both fingerprints, how alike
    the text is to its edited copy (near_edited) and to the next document
    (near_next), and the estimated n_shingles. Missing texts count as empty.
    Ids must be unique and not missing. Other columns are not read.
    """

    def fingerprints(placed: DataFrame, follow: Window) -> DataFrame:
        half = F.floor(F.col("n_chars") / 2).cast("int")
        edited = F.concat(
            F.substring("text", F.lit(1), F.col("n_chars").cast("int") - half),
            F.coalesce(F.substring(F.lead("text").over(follow), F.lit(1), half), F.lit("")),
        )
        keys = [id_col, "range", "borrowed", "n_chars"]
        texts = placed.withColumn("edited", edited)
        sketched = texts.select(
            *keys,
            F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
            sketch(F.col("text")).alias("own"),
            sketch(F.col("edited")).alias("changed"),
        )
        return sketched.withColumn("next", F.lead("own").over(follow))

    texts = docs.select(id_col, F.coalesce(text_col, F.lit("")).alias("text")).withColumn("n_chars", F.length("text").cast("long"))
    own, changed = F.col("own"), F.col("changed")
    return with_next(texts, id_col, fingerprints).select(
        id_col,
        "n_chars",
        "edited_sha256",
        as_text(own).alias("fingerprint"),
        as_text(changed).alias("edited_fingerprint"),
        resemblance(own, changed).alias("near_edited"),
        resemblance(own, F.col("next")).alias("near_next"),
        distinct_shingles(own).alias("n_shingles"),
    )
