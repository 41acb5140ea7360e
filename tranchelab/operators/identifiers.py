"""Identifier resolution: alias closure, alias rows and quote matching."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tranchelab.functions import columns as C
from tranchelab.session import materialize, release
from tranchelab.operators.universe import attribute_of


def identifier_closure(roots: DataFrame, id_mappings: DataFrame) -> DataFrame:
    """Every id reachable from each root along directed alias edges.

    ``roots`` has a ``root`` column.  Output rows are distinct
    (root, id, id_type) with id and id_type taken from the edge that reaches
    the id.  Edges are followed forwards only, so this is a per-root
    reachability set, not connected components; cycles are allowed.

    Paths double: what a root reaches in fewer than n hops is joined with the
    jumps of exactly n hops, and those jumps with each other.  A chain of a
    thousand edges so takes about ten rounds.  The search ends when a round
    reaches nothing new.
    """
    edges = materialize(id_mappings
                        .select(F.col("orig_id").alias("node"), F.col("duplicate_id").alias("id"),
                                F.col("duplicate_type").alias("id_type"))
                        .where(F.col("node").isNotNull() & F.col("id").isNotNull()).distinct(), "alias-edges")
    reach = roots.select("root", F.col("root").alias("node")).where(F.col("root").isNotNull()).distinct()
    jump, known = edges.select("node", F.col("id").alias("to")), -1
    while True:
        further = reach.join(jump, "node").select("root", F.col("to").alias("node"))
        size = Observation()
        wider = materialize(reach.union(further).distinct().observe(size, F.count(F.lit(1)).alias("rows")), "reached")
        count = size.get["rows"]
        if count == known:
            return wider.join(edges, "node").select("root", "id", "id_type").distinct()
        back = jump.select(F.col("node").alias("from"), F.col("to").alias("node"))
        longer = materialize(back.join(jump, "node").select(F.col("from").alias("node"), "to").distinct(), "jumps")
        release(reach, jump)
        reach, jump, known = wider, longer, count


def union_self_ids(closure: DataFrame, universe: DataFrame) -> DataFrame:
    """Reachable ids plus each security's own id, split into CUSIP and ISIN columns.

    An id of any other type (or of unknown type) leaves both columns null;
    such a row is kept once per root.
    """
    own = universe.select(F.col("sec_id").alias("root"), F.col("sec_id").alias("id"),
                          F.col("sec_id_type").alias("id_type"))
    ids = closure.select("root", "id", "id_type").unionByName(own)
    return ids.select(
        "root",
        F.when(F.col("id_type") == "CUSIP", F.col("id")).alias("cusip"),
        F.when(F.col("id_type") == "ISIN", F.col("id")).alias("isin"),
    ).distinct()


def security_aliases(self_ids: DataFrame, bond_info: DataFrame,
                     attached: DataFrame) -> DataFrame:
    """Every alias row a quote can match: root, CUSIP, ISIN and the root's ticker parts.

    A missing CUSIP or ISIN is filled from the vendor lookup row of the
    root; each MkTicker value of the root is split into shelf, series and
    class.  Several vendor rows or tickers multiply rows; the result is
    distinct.
    """
    vendor = bond_info.select(F.col("cusip").alias("v_cusip"), F.col("isin").alias("v_isin"))
    tickers = attribute_of(attached, "MkTicker", "ticker")
    shelf, series, cls = C.parse_ticker("ticker")
    return (self_ids
            .join(vendor, F.col("v_cusip") == F.col("root"), "left")
            .join(tickers, F.col("sec_id") == F.col("root"), "left")
            .select("root",
                    F.coalesce("cusip", "v_cusip").alias("cusip"),
                    F.coalesce("isin", "v_isin").alias("isin"),
                    shelf.alias("shelf"), series.alias("series"), cls.alias("class"))
            .distinct())


def _probe_keys(prefix: str = "") -> list:
    """Up to three match keys per row: by CUSIP, by ISIN, by full ticker."""
    p = prefix
    return [
        F.when(F.col(f"{p}cusip").isNotNull(),
               F.struct(F.lit("c").alias("kind"), F.col(f"{p}cusip").alias("k1"),
                        F.lit("").alias("k2"), F.lit("").alias("k3"))),
        F.when(F.col(f"{p}isin").isNotNull(),
               F.struct(F.lit("i").alias("kind"), F.col(f"{p}isin").alias("k1"),
                        F.lit("").alias("k2"), F.lit("").alias("k3"))),
        F.when(F.col(f"{p}shelf").isNotNull() & F.col(f"{p}series").isNotNull()
               & F.col(f"{p}class").isNotNull(),
               F.struct(F.lit("t").alias("kind"), F.col(f"{p}shelf").alias("k1"),
                        F.col(f"{p}series").alias("k2"), F.col(f"{p}class").alias("k3"))),
    ]


def _explode_keys(df: DataFrame, prefix: str = "") -> DataFrame:
    keys = F.filter(F.array(*_probe_keys(prefix)), lambda k: k.isNotNull())
    return (df.withColumn("_key", F.explode(keys))
            .withColumn("kind", F.col("_key.kind")).withColumn("k1", F.col("_key.k1"))
            .withColumn("k2", F.col("_key.k2")).withColumn("k3", F.col("_key.k3"))
            .drop("_key"))


IDENTIFIERS = ["cusip", "isin", "shelf", "series", "class"]


def _named_aliases(quotes: DataFrame, aliases: DataFrame) -> DataFrame:
    """The alias rows that each distinct set of identifiers, ``_name``, matches."""
    alias_rows = aliases.select("root", *[F.col(c).alias(f"alias_{c}") for c in IDENTIFIERS])
    named = quotes.select(*IDENTIFIERS).distinct()
    joined = _explode_keys(named).join(_explode_keys(alias_rows, "alias_"), ["kind", "k1", "k2", "k3"])
    cusip_eq = F.coalesce(F.col("cusip") == F.col("alias_cusip"), F.lit(False))
    isin_eq = F.coalesce(F.col("isin") == F.col("alias_isin"), F.lit(False))
    first_kind = ((F.col("kind") == "c")
                  | ((F.col("kind") == "i") & ~cusip_eq)
                  | ((F.col("kind") == "t") & ~cusip_eq & ~isin_eq))
    return joined.where(first_kind).select(_name().alias("_name"), *alias_rows.columns)


def _name() -> Column:
    # Structs with the same nulls are equal, unlike the columns themselves.
    return F.struct(*IDENTIFIERS)


def match_quotes(quotes: DataFrame, aliases: DataFrame) -> DataFrame:
    """Match quotes to alias rows by CUSIP, or ISIN, or the full ticker.

    One output row per matching (quote, alias row) pair: the quote's columns
    plus ``root`` and the alias row as ``alias_cusip`` .. ``alias_class``.

    Many quotes name a bond in the same way, so the distinct sets of
    identifiers are matched, and the quotes, read once more, are joined with
    the result.  No quote is copied or shuffled to find its aliases; a hot
    bond's quotes meet a few rows, which adaptive execution broadcasts or
    splits by their measured size.

    The three-way OR condition would plan as a nested-loop join.  Instead
    each side is exploded into at most three typed keys and joined once on
    (kind, key) equality; a pair reachable by several keys is kept only
    under its first matching kind (CUSIP, then ISIN, then ticker), which
    gives every pair exactly once, as the OR does.
    """
    return quotes.withColumn("_name", _name()).join(_named_aliases(quotes, aliases), "_name").drop("_name")


def match_quotes_dedupe(matches: DataFrame) -> DataFrame:
    """Distinct (quote_id, root) pairs of ``match_quotes``."""
    return matches.select("quote_id", "root").distinct()


def _resolved(quotes: DataFrame, aliases: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Quotes with an id of their own and their ``root``; the others, and those ids' (quote_id, root) pairs.

    Every set of identifiers is resolved to its distinct securities before it
    meets the quotes, so a quote with an id of its own finds none twice.  Only
    quotes that share an id need ``match_quotes_dedupe``.
    """
    roots = materialize(_named_aliases(quotes, aliases).select("_name", "root").distinct(), "named-securities")
    shared = materialize(quotes.groupBy("quote_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
                         .select(F.col("quote_id").alias("_id")), "shared-ids")
    same = F.col("quote_id").eqNullSafe(F.col("_id"))
    named = quotes.withColumn("_name", _name())
    own = named.join(shared, same, "left_anti").join(roots, "_name").select(*quotes.columns, "root")
    pairs = match_quotes_dedupe(named.join(shared, same, "left_semi").join(roots, "_name"))
    return own, quotes.join(shared, same, "left_semi"), pairs


def named_securities(quotes: DataFrame, aliases: DataFrame) -> DataFrame:
    """Distinct (quote_id, root) pairs: every security that a quote names."""
    own, _, pairs = _resolved(quotes, aliases)
    return own.select("quote_id", "root").unionByName(pairs)


def quotes_by_security(quotes: DataFrame, aliases: DataFrame) -> DataFrame:
    """Each quote's columns and ``root``, once for every security that its quote_id names."""
    own, others, pairs = _resolved(quotes, aliases)
    return own.unionByName(others.join(pairs, "quote_id").select(own.columns))


def alias_conflicts(closure: DataFrame, universe: DataFrame) -> DataFrame:
    """Ids claimed by more than one universe security (as own id or by alias).

    One row per (id, root) claim of such an id, with the number of roots
    claiming it.  Rows, not collected lists: an id shared by many securities
    never gathers into one task.
    """
    own = universe.select(F.col("sec_id").alias("root"), F.col("sec_id").alias("id"))
    claims = closure.select("root", "id").unionByName(own).distinct()
    shared = (claims.groupBy("id").agg(F.count(F.lit(1)).alias("n_roots"))
              .where(F.col("n_roots") > 1))
    return claims.join(shared, "id").select("id", "root", "n_roots")
