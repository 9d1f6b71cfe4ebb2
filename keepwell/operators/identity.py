"""Find customers that were recorded more than once, under mistyped names or birth dates.

Two records belong to one person if their birth dates are equal and their names differ by one
typing error, or if their names are equal and their birth dates agree in two of year, month and day.
Chains of such matches make one person.

Records are never compared pair by pair.  Names one error apart become equal when one letter is
left out of each at the right place, so every name is filed under all texts that lack one of its
letters, and what matches stands together there.  A file only holds different names that lack
one letter to the same text, so it stays small however common a surname is.
"""

from __future__ import annotations

import re
import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from keepwell.operators.components import connected_components
from keepwell.sources.raw import RawTables
from keepwell.sources.store import stage

_BLANKS = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")  # Unicode white space


def _plain(names: pa.Array) -> pa.Array:
    out = []
    for name in names.to_pylist():
        letters = unicodedata.normalize("NFD", (name or "").lower())
        out.append(_BLANKS.sub(" ", "".join(c for c in letters if unicodedata.category(c)[0] != "M")).strip(" "))
    return pa.array(out, pa.string())


def compared_name(name: str) -> Column:
    """A name in lower case, without accents and with single blanks; empty for null."""
    return F.arrow_udf(_plain, "string")(name)


def _links(*groups: tuple[str, ...]) -> Column:
    """Edges from a record to the smallest one of each group, given by its window columns."""
    return F.array(*[F.min("id").over(W.partitionBy(*g)) for g in groups])


def _one_error_apart(people: DataFrame) -> DataFrame:
    """Edges between records with equal birth dates and names one error apart."""
    place = F.explode(F.sequence(F.lit(0), F.length("name"))).alias("at")
    short = people.select("id", "name", "birth_date", place).select(
        "id", "at", F.substring("name", F.col("at"), F.lit(1)).alias("letter"),  # place 0 leaves nothing out
        F.xxhash64("birth_date", F.concat(F.substring("name", F.lit(1), F.greatest(F.col("at") - 1, F.lit(0))),
                                          F.substring("name", F.col("at") + 1, F.length("name")))).alias("rest"))
    before = F.lag(F.struct("letter", "at", "id")).over(W.partitionBy("rest").orderBy("letter", "at", "id"))
    whole = F.min(F.when(F.col("at") == 0, F.col("id"))).over(W.partitionBy("rest"))
    # a letter changed: the same place; one too many: the rest is a name; two swapped: one letter at neighbouring places
    swapped = F.when((before["letter"] == F.col("letter")) & (F.col("at") - before["at"] == 1) & (before["at"] > 0), before["id"])
    ends = F.concat(_links(("rest", "at")), F.array(whole, swapped))
    return short.withColumn("ends", ends).select(F.col("id").alias("a"), F.explode("ends").alias("b"))


def _other_birth_dates(people: DataFrame) -> DataFrame:
    """Edges between records with equal names and birth dates that agree in two parts."""
    parts = people.select("id", "name", F.year("birth_date").alias("y"), F.month("birth_date").alias("m"), F.day("birth_date").alias("d"))
    ends = _links(("name", "y", "m"), ("name", "y", "d"), ("name", "m", "d"))
    return parts.withColumn("ends", ends).select(F.col("id").alias("a"), F.explode("ends").alias("b"))


def duplicate_holders(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every holder with the person it belongs to (``person_id``, the smallest of its holder ids) and that person's ``records``.

    A holder without a name or birth date is a person of its own.
    """
    holders = RawTables(spark, raw_dir).holders.select("holder_id", "birth_date", compared_name("full_name").alias("name"))
    holders = stage(spark, holders, "names")
    known = (F.col("name") != "") & F.col("birth_date").isNotNull()
    # equal records are one node, so that a record typed in a thousand times is compared once
    people = stage(spark, holders.filter(known).groupBy("name", "birth_date").agg(F.min("holder_id").alias("id"), F.count(F.lit(1)).alias("n")), "people")
    edges = _one_error_apart(people).unionByName(_other_birth_dates(people)).filter("a <> b")
    found = connected_components(spark, edges).select(F.col("node").alias("id"), "component")
    people = people.join(found, "id", "left").withColumn("person_id", F.coalesce("component", "id"))
    records = people.groupBy("person_id").agg(F.sum("n").alias("records"))
    people = people.join(records, "person_id").select("name", "birth_date", "person_id", "records")
    return holders.join(people, ["name", "birth_date"], "left").select(
        "holder_id", F.coalesce("person_id", "holder_id").alias("person_id"), F.coalesce("records", F.lit(1)).cast("long").alias("records"))


# Reference SQL (DuckDB): all pairs compared, chains followed step by step.
DUPLICATE_HOLDERS_SQL = r"""
WITH RECURSIVE h AS (
    SELECT holder_id, birth_date AS b, trim(regexp_replace(strip_accents(lower(full_name)), '[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS n FROM holders),
e AS (
    SELECT x.holder_id AS a, y.holder_id AS b FROM h x JOIN h y ON x.holder_id <> y.holder_id AND x.n <> '' AND y.n <> ''
     AND ((x.b = y.b AND damerau_levenshtein(x.n, y.n) <= 1)
          OR (x.n = y.n AND CAST(year(x.b) = year(y.b) AS INT) + CAST(month(x.b) = month(y.b) AS INT) + CAST(day(x.b) = day(y.b) AS INT) >= 2))),
r AS (SELECT holder_id AS a, holder_id AS b FROM h UNION SELECT r.a, e.b FROM r JOIN e ON e.a = r.b),
p AS (SELECT a AS holder_id, min(b) AS person_id FROM r GROUP BY 1)
SELECT holder_id, person_id, count(*) OVER (PARTITION BY person_id) AS records FROM p"""
