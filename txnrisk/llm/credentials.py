"""Credentials in texts, told apart from copied examples by who else has them.

A key from a manual turns up with many owners, a working one with its own.
Every text is searched by patterns first. The hashes of all values found are
then counted over the whole corpus by distinct repositories and owners. Strings
that only look random, without a name beside them, count as credentials if few
owners have them.

Everything runs in Spark's own column functions. Only places and hashes of
values leave the task that reads a text, never the values.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from txnrisk.llm.common import read_table, text_of, written

# Kind: pattern, the group that holds the value, and the value's least length. Letters
# in the first one match in either case.
PATTERNS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"(?<![0-9a-f])[0-9a-f]{32,}", 0, 32),
    "opaque": (r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}", 0, 20),
}
NAMED = ("assign", "access", "hex")  # kinds that count whoever has them
COPIED_OWNERS = 3  # from so many owners on, a value is a copied example
COPIED_REPOSITORIES = 10  # or from so many repositories on
VARIED = 8  # different characters that a working credential has at least
LIVE, COPIED, PLAIN = "live", "copied", "plain"


def _matches(text: Column, kind: str) -> Column:
    """Each match of a pattern with the text before it: lengths of both, value length and hash, variety."""
    pattern, group, _ = PATTERNS[kind]
    find = lambda idx: F.regexp_extract_all(text, F.lit(pattern), F.lit(idx))
    between = F.split(text, pattern, -1)
    rows = F.arrays_zip(find(0).alias("match"), between.alias("before"), find(group).alias("value"))
    told = F.transform(F.filter(rows, lambda r: r["match"].isNotNull()), lambda r: F.struct(
        F.char_length(r["before"]).cast("long").alias("before"), F.char_length(r["match"]).cast("long").alias("size"),
        F.char_length(r["value"]).alias("value_size"), F.sha2(r["value"], 256).alias("hash"),
        (F.size(F.array_distinct(F.split(r["value"], ""))) >= VARIED).alias("varied"),
        r["value"].rlike("[0-9]").alias("digit")))
    return F.when(text.rlike(pattern), told)


def _places(found: DataFrame) -> DataFrame:
    """One row per match that is long enough, with its place in the text."""
    order = Window.partitionBy("row", "kind").orderBy("n")
    kinds = F.array(*[F.struct(F.lit(i).alias("kind"), F.col(kind).alias("found")) for i, kind in enumerate(PATTERNS)])
    least = F.element_at(F.array(*[F.lit(least) for _, _, least in PATTERNS.values()]), F.col("kind") + 1)
    ends = F.sum(F.col("m.before") + F.col("m.size")).over(order)
    return (found.select("row", "repository", "owner", F.inline(kinds))
            .select("row", "repository", "owner", "kind", F.posexplode("found").alias("n", "m"))
            .withColumn("end", ends).withColumn("start", F.col("end") - F.col("m.size"))
            .where(F.col("m.value_size") >= least)
            .select("row", "repository", "owner", "kind", "start", "end", "m.hash", "m.varied", "m.digit"))


def _apart(places: DataFrame) -> DataFrame:
    """Leave out random-looking strings without a digit, or that overlap a named match."""
    named = F.col("kind") < len(NAMED)
    before = Window.partitionBy("row").orderBy("start").rangeBetween(Window.unboundedPreceding, 0)
    after = Window.partitionBy("row").orderBy("start").rangeBetween(0, Window.unboundedFollowing)
    reached = F.coalesce(F.max(F.when(named, F.col("end"))).over(before), F.lit(0))
    coming = F.min(F.when(named, F.col("start"))).over(after)
    return (places.withColumn("_free", (reached <= F.col("start")) & (coming.isNull() | (coming >= F.col("end"))))
            .where(named | (F.col("_free") & F.col("digit") & F.col("varied"))).drop("_free", "digit"))


def ownership(found: DataFrame) -> DataFrame:
    """``hash, owners, repositories``: how many distinct ones have each value. Nulls count as one."""
    return (found.groupBy("hash", "owner", "repository").agg(F.lit(1).alias("one"))
            .groupBy("hash", "owner").agg(F.count("*").alias("repositories"))
            .groupBy("hash").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories")))


def find_credentials(documents: DataFrame) -> DataFrame:
    """``doc_id, secrets``: the credentials of every row of ``doc_id, text, repository, owner``.

    ``secrets`` is ordered by ``start``, then kind. Each has its ``kind``, its
    place (``start`` and ``end`` in characters from 0, end exclusive), in how
    many ``repositories`` and with how many ``owners`` its value occurs, and a
    ``status``: ``copied`` for widespread examples, ``live`` for values of few
    owners with enough different characters, ``plain`` for the rest. Strings of
    kind ``opaque`` are listed only if live. Null and empty texts have none, and
    repeated rows stay apart. Other columns are ignored.
    """
    text = text_of("text")
    found = written(documents.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.col("repository").cast("string"),
        F.col("owner").cast("string"), *[_matches(text, kind).alias(kind) for kind in PATTERNS]), "matches")
    some = reduce(lambda a, b: a | b, [F.col(kind).isNotNull() for kind in PATTERNS])
    places = written(_apart(_places(found.where(some))), "credentials")
    common = written(ownership(places), "ownership")
    copied = (F.col("owners") >= COPIED_OWNERS) | (F.col("repositories") >= COPIED_REPOSITORIES)
    status = F.when(copied, COPIED).when(F.col("varied"), LIVE).otherwise(PLAIN)
    judged = (places.drop("repository", "owner").join(common, "hash").withColumn("status", status)
              .where((F.col("kind") < len(NAMED)) | (F.col("status") == LIVE)))
    names = F.array(*map(F.lit, PATTERNS))
    lists = judged.groupBy("row").agg(F.sort_array(F.collect_list(F.struct(
        "start", "kind", "end", "repositories", "owners", "status"))).alias("secrets"))
    named = F.transform(F.coalesce("secrets", F.array()), lambda s: F.struct(
        F.get(names, s["kind"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
        s["repositories"].alias("repositories"), s["owners"].alias("owners"), s["status"].alias("status")))
    return found.select("row", "doc_id").join(lists, "row", "left").select("doc_id", named.alias("secrets"))


def credential_report(found: DataFrame) -> DataFrame:
    """Counts of each named kind and status, the places of all credentials, and a digest of the named ones."""
    count = lambda field, value: F.size(F.filter("secrets", lambda s: s[field] == value)).cast("long")
    spans = lambda secrets: F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    named = F.filter("secrets", lambda s: s["kind"].isin(*NAMED))
    return found.select(
        "doc_id", *[count("kind", kind).alias(f"n_{kind}") for kind in NAMED],
        F.sha2(spans(named), 256).alias("base_sha256"), spans(F.col("secrets")).alias("spans"),
        count("status", LIVE).alias("n_live"), count("status", COPIED).alias("n_copied"))


def document_credentials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in all documents. A source owns its texts, those of one language being a repository."""
    documents = read_table(spark, data_dir, "documents")
    return credential_report(find_credentials(documents.select(
        "doc_id", "text", F.col("source").alias("owner"),
        F.concat_ws("/", "source", "lang").alias("repository"))))
