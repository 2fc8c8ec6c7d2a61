"""Which columns of a table determine which others."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations, permutations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.copies import collapse_copies


def column_dependencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``determinant, dependent, row_count, exceptions, holds`` for every ordered pair of ``columns``.

    ``row_count`` counts the rows in which both are present. ``exceptions`` is the least number of them that would have to
    go for each value of the determinant to occur with one value of the dependent only. ``holds`` says that there
    are rows and none would have to go.

    Rows that agree in all columns are counted once, up front. Each unordered pair of columns is then counted by value
    pair, in one pass for all of them, and those counts serve both directions. Every step adds up
    before it shuffles, so a value that most rows share is no hot key.
    """
    rows = collapse_copies(df.select(*columns), "_rows")
    pairs = [F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.col(a).cast("string").alias("x"), F.col(b).cast("string").alias("y"))
             for a, b in combinations(columns, 2)]
    met = rows.select("_rows", F.explode(F.array(*pairs)).alias("p")).where("p.x IS NOT NULL AND p.y IS NOT NULL")
    counts = met.groupBy("p.a", "p.b", "p.x", "p.y").agg(F.sum("_rows").alias("n"))
    directions = F.array(*[F.struct(F.col(one).alias("determinant"), F.col(other).alias("dependent"), F.col(value).alias("value"))
                           for one, other, value in (("a", "b", "x"), ("b", "a", "y"))])
    values = counts.select("n", F.explode(directions).alias("d")).groupBy("d.determinant", "d.dependent", "d.value").agg(
        F.sum("n").alias("n"), F.max("n").alias("most"))
    found = values.groupBy("determinant", "dependent").agg(F.sum("n").alias("row_count"), F.sum(F.col("n") - F.col("most")).alias("exceptions"))
    every = df.sparkSession.createDataFrame(list(permutations(columns, 2)), "determinant string, dependent string")
    filled = every.join(found, ["determinant", "dependent"], "left").na.fill(0, ["row_count", "exceptions"])
    return filled.withColumn("holds", (F.col("row_count") > 0) & (F.col("exceptions") == 0))
