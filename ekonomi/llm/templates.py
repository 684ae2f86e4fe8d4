"""Removal of lines whose template recurs across documents, with a fixed-depth template tree.

A line goes down the tree by its number of tokens (parted by spaces) and its
leading tokens; numbers count as variable fields. A line's tokens are ranked by
how many different lines of its leaf have them at the same position. The
highest, which make up most of the line, are its constants, and the other
positions are variable too. Lines with the same constants share a template, of
which a leaf may hold many; a line with too few tokens in common with others is
a template of its own. Each different line counts once, so that one frequent
line can't make its own fields look constant. "Posted by Ana on 3 May" and "Posted by Jo on 12 May" thus
count as one line, while sentences that merely begin alike do not.

Copies of one document don't make its lines boilerplate: a template counts
once per family of documents. The family of a line is told by the smallest
hash of the document's lines (the largest, for the line with the smallest),
which copies and most near-copies share. Unrelated documents share it too if it
is boilerplate's, so families are told anew, by another hash and without the
lines found to recur, until no more are found.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.joins import broadcast_if_small
from .stored import stored, unused_name

LEADING = 2


def _masked_lines(text: Column) -> Column:
    """The text's lines, with every number as 0, and tabs and carriage returns as spaces."""
    text = F.replace(F.replace(text, F.lit("\t"), F.lit(" ")), F.lit("\r"), F.lit(" "))
    return F.split(F.regexp_replace(text, "[0-9]+", "0"), "\n")


def _leaf(line: Column) -> Column:
    """Leaf of the tree for a masked line: its number of tokens and the leading ones."""
    length = F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit("")))
    return F.xxhash64(length, F.substring_index(line, " ", LEADING))


def drop_recurring_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_documents: int = 10, min_constant: float = 0.75
) -> DataFrame:
    """``docs`` with recurring lines cut from the text, and ``n_lines`` and ``n_dropped`` added.

    A line goes, wherever it stands, if its template occurs in at least
    ``min_documents`` families of documents. ``min_constant`` is the share of
    a template's tokens that must be constant. Blank lines stay, and so do all
    other columns (``n_lines`` and ``n_dropped`` replace columns of these
    names). A null text stays null with no lines. Rows that repeat an id lose
    the lines that any of them loses at that position. Rows without an id are
    returned unchanged.
    """
    docs = docs.drop("n_lines", "n_dropped")
    source = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), _masked_lines(F.col(text_col)).alias("lines"))
    # The outer forms keep Spark from testing the lines beforehand, which would compute them twice more.
    bare = F.trim("line").alias("line")
    masked = source.select("id", F.posexplode_outer("lines").alias("at", "line")).select("id", "at", bare)
    keyed = masked.where("line <> ''").select("id", "at", F.xxhash64("line").alias("line_key"), _leaf(F.col("line")).alias("leaf"))
    known = stored(keyed, "line-templates")

    # Leaves that hold different lines of enough documents may have a template with variable fields.
    leaves = known.groupBy("leaf").agg(
        F.count(F.lit(1)).alias("n"), F.min("line_key").alias("low"), F.max("line_key").alias("high")
    ).where((F.col("n") >= min_documents) & (F.col("low") < F.col("high")))
    leaves = broadcast_if_small(stored(leaves.select("leaf"), "line-templates"))
    lines = source.select(F.explode_outer("lines").alias("line")).select(bare)
    crowded = lines.withColumn("leaf", _leaf(F.col("line"))).join(leaves, "leaf").select("leaf", F.xxhash64("line").alias("line_key"), "line")
    crowded = stored(crowded.distinct(), "line-templates").withColumn("tokens", F.split("line", " "))
    places = crowded.select("leaf", "line_key", F.size("tokens").alias("length"), F.posexplode("tokens").alias("place", "token"))
    places = places.withColumn("token", F.xxhash64("token"))
    constants = places.groupBy("leaf", "place", "token").agg(F.count(F.lit(1)).alias("times")).where("times > 1")
    ranked = F.sort_array(F.collect_list(F.struct((-F.col("times")).alias("rank"), "place", "token")))
    common = places.join(constants, ["leaf", "place", "token"]).groupBy("leaf", "line_key", "length").agg(ranked.alias("constants"))
    least = F.ceil(F.col("length") * min_constant).cast("int")
    common = common.where((F.size("constants") >= least) & (least < F.col("length")))
    template = F.xxhash64("leaf", F.transform(F.slice("constants", 1, least), lambda c: F.struct(c["place"], c["token"])))
    general = common.select("line_key", template.alias("template"))

    general = broadcast_if_small(stored(general, "line-templates"))
    named = known.join(general, "line_key", "left").withColumn("template", F.coalesce("template", "line_key"))
    named = stored(named, "line-templates")
    often = named.groupBy("template").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_documents).select("template")
    often = stored(named.join(broadcast_if_small(stored(often, "line-templates")), "template", "semi"), "line-templates")
    recurring, found, passes = None, 0, 0
    while True:
        marks, open_lines = named, often
        if recurring is not None:
            marks, open_lines = (t.join(broadcast_if_small(recurring), "template", "anti") for t in (named, often))
        mark = F.xxhash64("line_key", F.lit(passes))
        ends = marks.groupBy("id").agg(F.min(mark).alias("low"), F.max(mark).alias("high"))
        family = F.when(mark != F.col("low"), F.col("low")).otherwise(F.col("high"))
        families = open_lines.join(ends, "id").groupBy("template", family.alias("family")).agg(F.lit(1).alias("one")).groupBy("template").count()
        more = families.where(F.col("count") >= min_documents).select("template")
        recurring = stored(more if recurring is None else recurring.union(more), "line-templates")
        before, found, passes = found, recurring.count(), passes + 1
        # Two hashes at least: lines that always stand together may hide each other under one.
        if passes > 1 and found == before:
            break
    dropped = often.join(broadcast_if_small(recurring), "template", "semi")
    own_id, cut = unused_name("cut_id", docs), unused_name("cut", docs)
    dropped = dropped.groupBy("id").agg(F.collect_set("at").alias(cut)).withColumnRenamed("id", own_id)
    # Texts are the bulk of the input; they stay where they are while the places to cut fit into memory.
    dropped = broadcast_if_small(stored(dropped, "line-templates"))

    joined = docs.join(dropped, F.col(id_col) == F.col(own_id), "left")
    lines = F.split(F.col(text_col), "\n")
    kept = F.filter(lines, lambda _, at: ~F.array_contains(F.col(cut), at))
    return joined.select(
        *[
            F.when(F.col(cut).isNotNull(), F.array_join(kept, "\n")).otherwise(F.col(f"`{c}`")).alias(c) if c == text_col else F.col(f"`{c}`")
            for c in docs.columns
        ],
        F.coalesce(F.size(lines), F.lit(0)).alias("n_lines"),
        F.when(F.col(cut).isNotNull(), F.size(cut)).otherwise(0).alias("n_dropped"),
    )
