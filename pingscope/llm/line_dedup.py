"""Lines that other documents hold too: each stays in one document only.

Hashes of all lines seen so far lie in sorted runs.  A new batch of documents is
merge-anti-joined with every run, and the lines that none of them has become a
run of their own.  Once as many runs as :data:`FANOUT` have the same level, they
are merged into one of the next level, so that a line is rewritten a logarithmic
number of times and a batch meets few runs.

Runs are bucketed by hash: joins read them without a shuffle.  They are never
changed, and each is named by the batches it covers, so a batch that failed can
be repeated with the runs of the batches before it.
"""

from __future__ import annotations

import hashlib
import re
import string
import uuid
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from pingscope.llm.store import keep
from pingscope.sources.lake import finished_folders

#: Runs of one level that are merged into one of the next.
FANOUT = 3
#: Characters of a line, without white space around it, from which on it must not repeat.
LINE_CHARACTERS = 10

_SPACE = " \t\n\x0b\x0c\r"


class LineRuns:
    """Sorted runs of line hashes in a folder that the cluster shares.

    A folder keeps the number of buckets it began with.  Choose it so that a
    bucket of all hashes (16 bytes each) can be sorted by one task.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int):
        self.spark, self.folder, self.buckets = spark, folder.rstrip("/"), buckets

    def covering(self, batches: int) -> list[tuple[int, int, str]]:
        """(first batch, last batch, path) of the fewest runs that hold the first ``batches`` batches, oldest first."""
        found = {}
        for path in finished_folders(self.spark, self.folder, "run-*"):
            first, last = map(int, re.search(r"run-(\d+)-(\d+)-", path).groups())
            if last < batches and last >= found.get(first, (-1,))[0]:
                found[first] = last, path
        runs, following = [], 0
        while following < batches:
            if following not in found:
                raise FileNotFoundError(f"no run of batch {following} in {self.folder}")
            last, path = found[following]
            runs.append((following, last, path))
            following = last + 1
        return runs

    def lines(self, path: str) -> DataFrame:
        """Hashes of one run."""
        name = f"line_run_{hashlib.md5(path.encode()).hexdigest()}"
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {name} (line BINARY) USING parquet "
                       f"CLUSTERED BY (line) SORTED BY (line) INTO {self.buckets} BUCKETS LOCATION '{path}'")
        return self.spark.table(name)

    def _write(self, lines: DataFrame, first: int, last: int) -> None:
        path = f"{self.folder}/run-{first:06d}-{last:06d}-{uuid.uuid4().hex[:8]}"
        table = self.lines(path)
        lines.select(*table.columns).repartition(self.buckets, "line").write.insertInto(f"line_run_{hashlib.md5(path.encode()).hexdigest()}")

    def unseen(self, lines: DataFrame, batch: int) -> DataFrame:
        """Rows of ``lines`` whose ``line`` none of the batches before ``batch`` holds."""
        for _, _, path in self.covering(batch):
            lines = lines.hint("merge").join(self.lines(path), "line", "left_anti")
        return lines

    def add(self, lines: DataFrame, batch: int) -> None:
        """Write the new lines of a batch as a run, and merge runs where enough of one level lie side by side."""
        self._write(lines, batch, batch)
        while True:
            runs = self.covering(batch + 1)[-FANOUT:]
            if len(runs) < FANOUT or len({last - first for first, last, _ in runs}) > 1:
                return
            merged = self.lines(runs[0][2])
            for _, _, path in runs[1:]:
                merged = merged.unionByName(self.lines(path))
            self._write(merged, runs[0][0], batch)


def _occurrences(docs: DataFrame) -> DataFrame:
    """(id, row, at, line) of every line that is long enough, with its hash."""
    lower = F.translate(F.coalesce("text", F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    lines = docs.select("id", _row(), F.posexplode(F.split(lower, "\n")).alias("at", "text"))
    lines = lines.select("id", "row", "at", F.btrim("text", F.lit(_SPACE)).alias("text")).where(F.length("text") >= LINE_CHARACTERS)
    return lines.select("id", "row", "at", F.unhex(F.md5("text")).alias("line"))


def _row() -> Column:
    """Tells rows of one id apart."""
    return F.xxhash64("text").alias("row")


def _repeats(lines: DataFrame, runs: LineRuns, batch: int) -> DataFrame:
    """Places of the lines that an earlier batch holds, or a document of this one with a smaller id."""
    first = lines.groupBy("line").agg(F.min("id").alias("holder"))
    new = keep(runs.unseen(first, batch), "new-lines")
    runs.add(new, batch)
    new = new.withColumnRenamed("line", "held")
    return lines.join(new, (F.col("line") == F.col("held")) & F.col("id").eqNullSafe(F.col("holder")), "left_anti")


def _in_batches(docs: DataFrame, batches: int) -> Iterator[Column]:
    """Conditions that cut documents into about equal batches by id, smallest first; rows without an id come last."""
    cuts = docs.select(F.percentile_approx("id", [i / batches for i in range(1, batches)], 1000)).first()[0] or []
    cuts = sorted(set(cuts))
    for low, high in zip([None, *cuts], [*cuts, None]):
        above = F.lit(True) if low is None else F.col("id").isNull() | (F.col("id") > low)
        yield above & (F.lit(True) if high is None else F.col("id") <= high)


def drop_repeated_lines(docs: DataFrame, runs: LineRuns, first_batch: int = 0, batches: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Take lines out of documents that hold them in addition to another one.

    A line stays in the document with the smallest id, as often as that holds
    it, unless an earlier batch in ``runs`` has it already.  Lines are equal when
    they match without white space around them and with A-Z in lower case;
    those of fewer than :data:`LINE_CHARACTERS` characters always stay.
    ``docs`` are taken in so many ``batches``, by id, numbered from ``first_batch``.

    Returns one row per input row: ``id``, ``text`` (what stays), ``n_lines``
    (before) and ``n_dropped``.  Null and empty texts are one empty line.  Rows
    without an id come after all others.  Rows with equal ids count as one
    document.  An empty table gives an empty result.  Texts of any length are
    read whole.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    lines = keep(_occurrences(docs), "lines")
    repeats = None
    for number, batch in enumerate(_in_batches(docs, batches), first_batch):
        found = _repeats(lines.where(batch), runs, number)
        repeats = found if repeats is None else repeats.unionByName(found)
    cuts = repeats.groupBy(F.col("id").alias("of"), F.col("row").alias("of_row")).agg(F.array_sort(F.collect_set("at")).alias("cuts"))
    cut = docs.withColumn("row", _row()).join(cuts, F.col("id").eqNullSafe(F.col("of")) & (F.col("row") == F.col("of_row")), "left").select(
        "id", F.split(F.coalesce("text", F.lit("")), "\n").alias("lines"), F.coalesce("cuts", F.array().cast("array<int>")).alias("cuts"))
    # What lies between two cuts stays; no line is searched for in the list of cuts.
    begins = F.concat(F.array(F.lit(0)), F.transform("cuts", lambda at: at + 1))
    kept = F.flatten(F.zip_with(begins, F.concat("cuts", F.array(F.size("lines"))), lambda a, b: F.slice("lines", a + 1, b - a)))
    return cut.select("id", F.array_join(kept, "\n").alias("text"), F.size("lines").cast("bigint").alias("n_lines"), F.size("cuts").cast("bigint").alias("n_dropped"))
