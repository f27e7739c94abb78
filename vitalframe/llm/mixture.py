"""Mixing a corpus to target weights by iterative proportional fitting.

Tokens are summed once per cell of source, language and topic. The cells' rates (the share of a cell's tokens
that is kept) are then raked: for each margin in turn they are scaled so that the kept tokens meet its target,
and no rate exceeds one, since a document is taken once or not at all. A value with fewer tokens than its target
asks for gives all it has, and the others of its margin share what is missing, in proportion to their targets. A
document is sampled if a number derived from its id is below its cell's rate, so a second run takes the same documents.
Each result row names the target and the planned share of its source, language and topic, so a value that falls short
can be seen.

Sources and languages count as given, null as a value of its own. The topic is a coarse one, read off the text's
form: notices, contact data, source-like text with keys, tables, or prose. Null and empty texts have no tokens
and never count for the weights; they take their cell's rate, or none in a cell without tokens. Documents with
equal ids are sampled together. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from vitalframe.llm.documents import read_documents, stored

MARGINS = ("source", "lang", "topic")
KEEP_SHARE = 0.8     # of all tokens
FLATTENING = 0.7     # default target of a value: its share of the tokens, to this power
SWEEPS = 8


def topic_of(text: Column) -> Column:
    """Coarse topic of a text, by the first rule that holds."""
    return (F.when(text.rlike("(?i)licen[sc]e|copyright|all rights reserved"), "notice")
            .when(text.rlike(r"\w@\w"), "contact")
            .when(text.rlike(r"(?i)(password|token|api_?key)\W{1,5}\w"), "code")
            .when(text.rlike(r"\|[^|\n]{1,200}\|"), "table")
            .otherwise("prose"))


def token_count(text: Column) -> Column:
    """Words between white space."""
    return F.size(F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda word: word != "")).cast("long")


def _profile(docs: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", F.col("source").cast("string").alias("source"), F.col("lang").cast("string").alias("lang"),
                       topic_of(text).alias("topic"), token_count(text).alias("n_tokens"))


def _goals(cells: DataFrame, margin: str, given: DataFrame | None, flattening: float, budget: float) -> DataFrame:
    """Target share of each value of a margin, as given or else flattened from the corpus, and the tokens to keep of it."""
    values = cells.groupBy(margin).agg(F.sum("tokens").alias("there"))
    if given is None:
        values = values.withColumn("weight", F.when(F.col("there") > 0, F.pow("there", F.lit(flattening))).otherwise(0.0))
        total = values.agg(F.sum("weight")).first()[0]
        values = values.withColumn("target", F.col("weight") / F.lit(total or 1.0))
    else:
        wanted = given.select(F.col(margin).alias("_value"), F.col("weight").cast("double").alias("target"))
        values = values.join(wanted, F.col(margin).eqNullSafe(F.col("_value")), "left").fillna(0.0, ["target"])
    # Raise the common level until it makes up for the values that have less than their target.
    level, higher = 0.0, float(budget)
    while higher > level * (1 + 1e-9):
        level = higher
        short = F.col("there") <= F.col("target") * level
        given_whole, rest = values.agg(F.sum(F.when(short, F.col("there"))), F.sum(F.when(~short, F.col("target")))).first()
        higher = (budget - (given_whole or 0)) / rest if rest else level
    return values.select(F.col(margin).alias("_value"), F.col("target").alias(f"target_{margin}"),
                         F.least(F.col("there"), F.col("target") * level).alias(f"goal_{margin}"))


def cell_rates(profile: DataFrame, targets: dict[str, DataFrame] | None = None, keep_share: float = KEEP_SHARE,
               flattening: float = FLATTENING, sweeps: int = SWEEPS) -> DataFrame:
    """One row per (source, lang, topic): its tokens and the raked rate at which its documents are kept.

    ``targets`` may name, for a margin, a frame of its values and their ``weight`` (shares that add up to one).
    ``target_*`` is the share that a cell's value of a margin should have of the kept tokens, ``planned_*`` what it gets.
    """
    cells = stored(profile.groupBy(*MARGINS).agg(F.sum("n_tokens").alias("tokens"), F.count(F.lit(1)).alias("documents")))
    budget = keep_share * (cells.agg(F.sum("tokens")).first()[0] or 0)
    raked = cells.withColumn("rate", F.lit(keep_share))
    for margin in MARGINS:
        goals = _goals(cells, margin, (targets or {}).get(margin), flattening, budget)
        raked = raked.join(goals, F.col(margin).eqNullSafe(F.col("_value")), "left").drop("_value")
    raked = stored(raked)
    kept = F.col("rate") * F.col("tokens")
    for _ in range(sweeps):
        for margin in MARGINS:
            now = F.sum(kept).over(W.partitionBy(margin))
            scale = F.when(now > 0, F.col(f"goal_{margin}") / now).otherwise(0.0)
            raked = raked.withColumn("rate", F.least(F.lit(1.0), F.col("rate") * scale))
        raked = stored(raked)
    total = raked.agg(F.sum(kept)).first()[0] or 1.0
    return raked.withColumns({f"planned_{m}": F.sum(kept).over(W.partitionBy(m)) / total for m in MARGINS})


def sampled(docs: DataFrame, targets: dict[str, DataFrame] | None = None, keep_share: float = KEEP_SHARE,
            seed: int = 0) -> DataFrame:
    """Each document's cell, tokens, probability of being kept, whether it is, and the shares that its values aim for and get."""
    profile = _profile(docs)
    rates = cell_rates(profile, targets, keep_share)
    same_cell = [F.col(f"d.{m}").eqNullSafe(F.col(f"r.{m}")) for m in MARGINS]
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col("doc_id")), F.lit(1 << 40)) / F.lit(float(1 << 40))
    return (profile.alias("d").join(rates.alias("r"), same_cell, "left")
            .select("d.doc_id", "d.source", "d.lang", "d.topic", "d.n_tokens",
                    F.col("r.rate").alias("probability"), (draw < F.col("r.rate")).alias("kept"),
                    *(f"r.{kind}_{m}" for m in MARGINS for kind in ("target", "planned"))))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sampling decision for each document that flattens the mix of sources, languages and topics."""
    return sampled(read_documents(spark, tables_dir))
