"""Product names that are probably misspellings of each other.

Two names within two edits agree everywhere but in two places. A name is cut into a few pieces, and
for each choice of one or two pieces the rest of the name becomes a search key. Edits move what
follows them, so the shorter name of a pair tries each way in which its two places can be one
character longer or shorter. The number of keys is the same for every name, however long, and names
meet only where most of their text is equal; each meeting is then measured exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedkit.operators.partitioning import task_slots

MOST_EDITS = 2
PIECES = 6


def folded_name(c: str = "product_name") -> Column:
    """The name in lower case without surrounding spaces, tabs and line ends."""
    return F.lower(F.btrim(F.col(c), F.lit(" \t\r\n")))


def _layouts(pieces: int, lengths: list[tuple[int, int]]) -> Column:
    """Where two names may differ: pieces ``i`` and ``j`` of the longer one, and how many more
    characters it has there. Edits within one piece count as ``first``."""
    one = [(i, i, longer, 0) for i in range(pieces) for longer in sorted({a + b for a, b in lengths})]
    two = [(i, j, a, b) for i in range(pieces) for j in range(i + 1, pieces) for a, b in lengths]
    return F.array(*[
        F.struct(*[F.lit(v).alias(n) for n, v in zip(("i", "j", "first", "second"), layout)]) for layout in one + two
    ])


def _keys(names: DataFrame, pieces: int, lengths: list[tuple[int, int]], id_name: str) -> DataFrame:
    """The search keys of every name, as the longer one of a pair (``lengths`` is (0, 0)) or the other."""
    placed = names.select("name", "id", F.inline(_layouts(pieces, lengths))).withColumns({
        "longer": F.char_length("name") + F.col("first") + F.col("second"),
        "digits": F.regexp_replace("name", "[^0-9]", ""),
    })

    def cut(k: Column) -> Column:
        return F.floor(k * F.col("longer") / pieces).cast("int")

    # Text before piece i, between both pieces, and after piece j.
    start = cut(F.col("i") + 1) - F.col("first")
    between = F.when(F.col("i") == F.col("j"), 0).otherwise(cut(F.col("j")) - cut(F.col("i") + 1))
    after = F.col("longer") - cut(F.col("j") + 1)
    fits = (F.col("i") == F.col("j")) | (start >= 0)
    key = F.xxhash64(
        "digits", "longer", "i", "j",
        F.substring("name", F.lit(1), cut(F.col("i"))),
        F.substring("name", F.greatest(start, F.lit(0)) + 1, between),
        F.substring("name", F.char_length("name") - after + 1, after),
    )
    return placed.where(fits & (after <= F.char_length("name"))).select(key.alias("key"), F.col("id").alias(id_name))


def misspelt_names(products: DataFrame, *, pieces: int = PIECES) -> DataFrame:
    """One row per pair of different names within two edits that hold the same digits in the same
    order: name_a, name_b (in code point order), edits, and under how many products each is
    listed (products_a, products_b). The rarer name is the likely mistake.

    An edit inserts, deletes or replaces one character. Case and surrounding white space don't
    matter; NULL and empty names are left out. All pairs are found, for names of every length.
    ``pieces`` changes the work only: more of them mean more keys and fewer chance meetings.

    Keys and the names behind them are 64-bit hashes, so no long name is copied per key; names that share
    a hash by chance are told apart when pairs are measured.
    """
    names = (
        products.select(folded_name().alias("name"), "product_id").where("name != ''")
        .groupBy("name").agg(F.count_distinct("product_id").alias("products"))
        .withColumn("id", F.xxhash64("name"))
    )
    # The names are small but their keys are many; a set number of partitions keeps Spark from
    # merging the names into a few tasks.
    tasks = max(task_slots(products), int(products.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    names = names.repartition(tasks, "id")
    longer = _keys(names, pieces, [(0, 0)], "a")
    other = _keys(names, pieces, [(0, 0), (1, -1), (-1, 1), (1, 0), (0, 1), (1, 1)], "b")
    # Spark's estimate of a size leaves out that each name has many keys; without the hint it broadcasts all of them.
    met = longer.hint("merge").join(other, "key").where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()

    def side(letter: str) -> DataFrame:
        return names.select(F.col("id").alias(letter), F.struct("name", "products").alias(f"of_{letter}"))

    pairs = met.hint("merge").join(side("a"), "a").hint("merge").join(side("b"), "b").select(
        F.least("of_a", "of_b").alias("x"), F.greatest("of_a", "of_b").alias("y"))
    return (
        pairs.withColumn("edits", F.levenshtein("x.name", "y.name", MOST_EDITS))
        .where((F.col("edits") > 0) & (F.regexp_replace("x.name", "[^0-9]", "") == F.regexp_replace("y.name", "[^0-9]", "")))
        .select(F.col("x.name").alias("name_a"), F.col("y.name").alias("name_b"), "edits",
                F.col("x.products").alias("products_a"), F.col("y.products").alias("products_b"))
    )
