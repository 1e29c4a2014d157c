"""Customers recognised across sessions by the e-mail addresses and RUT numbers they gave."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from charla.functions.text import percent_decode
from charla.sources.tables import TemporaryTables

EMAIL = r"\A[^@]+@[^@]*\.[^@]*\z"
RUT = r"\A[0-9]{7,8}-[0-9k]\z"


def identifiers(text: Column) -> Column:
    """The e-mail addresses and RUT numbers in a text, in lower case, a RUT without its dots.

    A RUT has 7 or 8 digits, a hyphen and a check digit or 'k', which isn't verified.
    """
    words = F.regexp_extract_all(text, F.lit(r"[A-Za-z0-9._+@-]+"), F.lit(0))
    words = F.transform(words, lambda w: F.lower(F.btrim(w, F.lit("._+-"))))

    def identifier(word: Column) -> Column:
        number = F.replace(word, F.lit("."), F.lit(""))
        return F.when(word.rlike(EMAIL), word).when(number.rlike(RUT), number)

    return F.array_distinct(F.array_compact(F.transform(words, identifier)))


def smallest_connected(links: DataFrame, tables: TemporaryTables) -> DataFrame:
    """(node, root): the smallest node that each linked node can reach, itself included.

    ``links`` has columns node and other without NULLs.  In every step, each node
    passes its greater neighbours, then its smaller ones, to the smallest node it
    knows.  This at least halves long chains, keeps the number of links from
    growing, and ends when every node is linked to its root alone.
    """

    def with_least(pairs: DataFrame) -> DataFrame:
        least = pairs.groupBy("node").agg(F.min("other").alias("least"))
        return pairs.join(least.withColumn("least", F.least("node", "least")), "node")

    def downward(a: Column, b: Column) -> list[Column]:
        return [F.greatest(a, b).alias("node"), F.least(a, b).alias("other")]

    node, other, least = F.col("node"), F.col("other"), F.col("least")
    links = tables.save(links.where(node != other).select(*downward(node, other)).distinct(), "links")
    before = None
    while True:
        both = links.unionByName(links.select(other.alias("node"), node.alias("other")))
        up = with_least(both).where(other > node).select(*downward(other, least)).distinct()
        down = with_least(up)
        down = down.select(*downward(other, least)).unionByName(down.select(*downward(node, least)))
        links = tables.save(down.where(node != other).distinct(), "links")
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = links.select(other.alias("node"), other.alias("root")).distinct()
    return links.select("node", other.alias("root")).unionByName(roots)


def customer_links(messages: DataFrame, tables: TemporaryTables) -> DataFrame:
    """One row per session: its customer, named by their smallest session, and their number of sessions.

    Sessions that share an identifier in a user message belong together, also
    through others.  Each is linked to the smallest session with the identifier,
    so one that many sessions share gives no pairs of them.
    """
    ids = F.when(F.col("role") == "user", identifiers(percent_decode(F.col("content"))))
    found = tables.save(messages.select("session_id", F.explode_outer(ids).alias("id")).distinct(), "identifiers")
    sessions, given = found.select("session_id").distinct(), found.where("id is not null")
    first = given.groupBy("id").agg(F.min("session_id").alias("other"), F.count(F.lit(1)).alias("n")).where("n > 1")
    roots = smallest_connected(given.join(first, "id").select(F.col("session_id").alias("node"), "other"), tables)
    rows = sessions.join(roots.withColumnRenamed("node", "session_id"), "session_id", "left")
    rows = rows.select("session_id", F.coalesce("root", "session_id").alias("cliente"))
    sizes = rows.groupBy("cliente").agg(F.count(F.lit(1)).alias("sesiones"))
    return rows.join(sizes, "cliente").select("session_id", "cliente", "sesiones")
