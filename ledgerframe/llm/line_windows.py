"""Line deduplication by overlapping windows of three lines.

Every run of three consecutive lines is hashed; of equal runs anywhere in the corpus, the earliest stays
and the lines of the others go. Windows overlap, so longer repeats are covered whole, while a single line
that repeats among different neighbours stays.

Blank lines count for nothing, but go if the window around them goes. A document with one or two lines
is one shorter window. Null and empty texts have no window and come back empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerframe.llm.lines import cut_lines, digest, later_occurrences, normal, place, with_key


def drop_repeated_windows(docs: DataFrame, width: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document without the windows that stand earlier in the corpus; columns as ``lines.cut_lines``."""
    keyed = with_key(docs, id_col, text_col)
    hashed = F.transform(F.split("text", "\n"), lambda line, i: F.struct(i.alias("line"), digest(normal(line)).alias("digest")))
    filled = F.filter(hashed, lambda x: x["digest"] != digest(F.lit("")))
    # explode() holds the hashes fast; otherwise Spark would hash the whole text again for every window.
    lined = keyed.select("doc_id", "text_hash", F.explode(F.array(filled)).alias("lines")).where(F.size("lines") > 0)

    def window(i):
        inside = F.slice("lines", i, width)
        return F.struct(
            digest(F.transform(inside, lambda x: x["digest"])).alias("digest"),
            F.element_at(inside, 1)["line"].alias("first_line"),
            F.element_at(inside, -1)["line"].alias("last_line"),
        )

    starts = F.sequence(F.lit(1), F.greatest(F.size("lines") - (width - 1), F.lit(1)))
    windows = lined.select("doc_id", "text_hash", F.inline(F.transform(starts, window)))
    later = later_occurrences(windows.withColumn("place", place("first_line")))
    gone = later.select("doc_id", "text_hash", F.explode(F.sequence("first_line", "last_line")).alias("line"))
    return cut_lines(keyed, gone)
