"""Find exact copies by radix partitioning from the first byte on.

Texts are split into digits: byte strings of growing width.  The first digit parts all texts into
groups; each further digit splits only groups that still hold several texts, until a group is single or
its texts have ended.  Texts left together are equal byte for byte, so no digest decides.  Digits lie in
columns of one table, and each pass reads only its own.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workforce_reports.llm.tables import Scratch

FIRST_WIDTH, GROWTH, DIGITS = 64, 16, 8
WHITE_SPACE = " \t\n\x0b\f\r"


@dataclass(frozen=True)
class Digit:
    """The ``number``-th digit of a text; eight of them hold the longest text that Spark can."""

    number: int

    @property
    def width(self) -> int:
        return FIRST_WIDTH * GROWTH**self.number

    @property
    def start(self) -> int:
        return FIRST_WIDTH * (GROWTH**self.number - 1) // (GROWTH - 1)

    def of(self, content: Column) -> Column:
        """The digit's bytes, empty right behind the text's end and null beyond."""
        width = min(self.width, 2**31 - 1)
        return F.when(F.octet_length(content) >= self.start, F.substring(content, self.start + 1, width)).alias(f"digit_{self.number}")


def without_white_space(text: Column) -> Column:
    return F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def find_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", scratch: Scratch | None = None) -> DataFrame:
    """One row per row of ``docs``: id, keep_id, group_size and text_sha256 of the text without white space.

    Texts are equal if they are without white space; null counts as empty, and all empty texts are
    equal.  Of equal texts the one with the most characters stays, of those the smallest id.  Rows that
    repeat an id are told apart by their texts; with equal texts they count as copies but share their keep_id.
    A row without an id is nobody's copy: its keep_id is null and its group_size 1.  An empty table gives an
    empty result.
    The result reads tables in ``scratch``; a caller that passes one clears it after writing the result.
    """
    scratch = scratch or Scratch(docs.sparkSession, "exact-copies")
    digits = [Digit(number) for number in range(DIGITS)]
    plain = docs.select(docs[key].alias("id"), F.coalesce(F.length(docs[text]), F.lit(0)).alias("characters"), without_white_space(docs[text]).alias("plain"))
    content = F.to_binary("plain", F.lit("utf-8"))
    # Ids may repeat, so a number of its own names each row from here on.
    numbered = plain.select(
        F.monotonically_increasing_id().alias("row"), "id", "characters", F.sha2(content, 256).alias("text_sha256"), *[digit.of(content) for digit in digits]
    )
    table = scratch.save(numbered, "digits")

    open_groups, ended = None, []
    for digit in digits:
        rows = table.where("id is not null").select("row", F.col(f"digit_{digit.number}").alias("digit")).where("digit is not null")
        # Open texts and groups grow with the corpus, so these joins shuffle at any size instead of changing their plan at one.
        if open_groups is None:
            rows = rows.withColumn("was", F.lit(0).cast("long"))
        else:
            rows = scratch.save(rows.join(open_groups.hint("merge"), "row"), f"open-{digit.number}")
        groups = rows.groupBy("was", "digit").agg(F.min("row").alias("together"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
        groups = scratch.save(groups, f"groups-{digit.number}")
        split = rows.join(groups.hint("merge"), ["was", "digit"]).select("row", F.col("together").alias("was"), (F.octet_length("digit") < digit.width).alias("ended"))
        split = scratch.save(split, f"split-{digit.number}")
        ended.append(split.where("ended").select("row", "was"))
        open_groups = split.where("not ended").select("row", "was")
        if open_groups.isEmpty():
            break

    members = ended[0]
    for more in ended[1:]:
        members = members.unionByName(more)
    measured = table.select("row", "id", "characters").join(members, "row")
    best = F.min(F.struct((-F.col("characters")).alias("fewest"), "id"))["id"]
    kept = scratch.save(measured.groupBy("was").agg(best.alias("keep_id"), F.count(F.lit(1)).alias("group_size")), "kept")
    return (
        table.select("row", "id", "text_sha256")
        .join(members.join(kept, "was").drop("was"), "row", "left")
        .select("id", F.coalesce("keep_id", "id").alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"), "text_sha256")
    )
