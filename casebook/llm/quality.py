"""Scores document quality from word and layout evidence, combined with what is known of the document's site.

The document classifier is a logistic regression on the words and layout traits that tell bad from good labelled
documents.  Over all documents, grouped sums of its probabilities give each host and each path of a host a rate of
good documents.  Rates are shrunk: a path with few documents towards its host, a host towards all documents, by
strengths estimated from how much the rates differ (empirical Bayes).
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casebook.sources.scratch import scratch_tables
from casebook.llm.textblocks import ALPHANUMERIC, blocks, mix, words
from casebook.llm.textcolumns import add_text_columns

#: Labelled documents to learn from; more do not change the few thousand traits that matter.
LABELLED_ROWS = 20_000
#: A trait counts against a document if so many labelled documents have it, and one in so many of them all; if that many deviations separate its rate
#: among bad documents from chance, and if its log-odds of bad are so high.  Traits of good documents don't count: a
#: long text gathers many, which would outweigh one insult.
TRAIT_DOCUMENTS, TRAIT_ONE_IN, TRAIT_DEVIATIONS, TRAIT_WEIGHT, TRAITS = 4, 2000, 4.0, 1.0, 20_000
#: Weight of the squared log-odds in the regression, which keeps rare traits near zero.
PENALTY = 0.3

_SHARES = np.array([0.002, 0.01, 0.03, 0.06, 0.1, 0.2, 0.4])
_LETTERS, _CAPITALS, _SPACES = (np.zeros(256, dtype=bool) for _ in range(3))
_CAPITALS[65:91] = True
_SPACES[[9, 10, 13, 32]] = True
_SYMBOLS = ~ALPHANUMERIC & ~_SPACES
_SYMBOLS[[ord(c) for c in ".,;'-"]] = False


def _traits(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For blocks of texts: the number of rows, and row and trait of each distinct trait, rows in order."""
    for _, _, data, offsets in blocks(texts):
        hashes, first = words(data, offsets, ALPHANUMERIC)
        counts = np.diff(first)
        sums = lambda mask, at: np.diff(np.concatenate([[0], np.cumsum(mask)])[at])
        size = np.maximum(np.diff(offsets), 1)
        again = np.zeros(len(hashes), dtype=bool)
        again[1:] = hashes[1:] == hashes[:-1]
        shares = (
            sums(_SYMBOLS[data], offsets) / size,
            sums(_CAPITALS[data], offsets) / size,
            sums(again, first) / np.maximum(counts, 1),
        )
        rows = np.arange(len(counts))
        layout = [mix(np.digitize(s, _SHARES).astype(np.uint64) + np.uint64(100 * i)) for i, s in enumerate(shares)]
        yield len(counts), np.concatenate([np.repeat(rows, counts), *[rows] * len(layout)]), np.concatenate([hashes, *layout])


def learn_traits(docs: DataFrame, labels: DataFrame, id_column: str, text_column: str, labelled_rows: int) -> tuple[np.ndarray, np.ndarray, float]:
    """Traits that tell bad from good documents, sorted, with their log-odds of good; and the log-odds without any.

    ``labels`` has the id column and a boolean ``good``.  With no labels of one kind there are no traits.
    """
    sample = labels.filter(F.col(id_column).isNotNull() & F.col("good").isNotNull()).groupBy(id_column).agg(F.min("good").alias("good"))
    sample = sample.orderBy(F.xxhash64(id_column), id_column).limit(labelled_rows)
    sample = sample.select(F.col(id_column).alias("__id"), F.col("good").alias("__good"))
    known = docs.join(F.broadcast(sample), F.col(id_column) == F.col("__id")).select(F.col(text_column).alias("text"), "__good")

    def distinct_traits(texts: pa.Array) -> Iterator[list[pa.Array]]:
        for count, row, trait in _traits(texts):
            order = np.lexsort((trait, row))
            row, trait = row[order], trait[order]
            new = np.append(True, (row[1:] != row[:-1]) | (trait[1:] != trait[:-1]))[: len(row)]
            first = np.searchsorted(row[new], np.arange(count + 1))
            yield [pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(trait[new].view(np.int64)))]

    traits = add_text_columns(known, "text", ["__good"], "traits array<bigint>", distinct_traits)
    good = F.col("__good").cast("bigint")
    with scratch_tables(docs.sparkSession) as scratch:
        traits = scratch.keep(traits)
        total, n_good = traits.agg(F.count("*"), F.coalesce(F.sum(good), F.lit(0))).first()
        n_bad = total - n_good
        prior = math.log((n_good + 1) / (n_bad + 1))
        counts = traits.select(F.explode("traits").alias("trait"), good.alias("good"))
        counts = counts.groupBy("trait").agg(F.count("*").alias("n"), F.sum("good").alias("g")).filter(
            F.col("n") >= max(TRAIT_DOCUMENTS, total / TRAIT_ONE_IN)
        )
        share = n_good / max(total, 1)
        off = F.abs(F.col("g") - F.col("n") * share) / F.sqrt(F.col("n") * max(share * (1 - share), 1e-9))
        weight = F.log((F.col("g") + 0.5) / (n_good + 1)) - F.log((F.col("n") - F.col("g") + 0.5) / (n_bad + 1))
        chosen = counts.select("trait", off.alias("off"), weight.alias("weight")).filter(
            (F.col("off") >= TRAIT_DEVIATIONS) & (F.col("weight") <= -TRAIT_WEIGHT)
        )
        chosen = [r.trait for r in chosen.orderBy(F.desc("off"), "trait").limit(TRAITS).collect()] if n_good and n_bad else []
        known = np.sort(np.array(chosen, dtype=np.int64).view(np.uint64))
        if not len(known):
            return known, np.zeros(0), prior

        def places(texts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in texts:
                lists = batch.column(1)
                trait = lists.flatten().to_numpy().view(np.uint64)
                at = np.minimum(np.searchsorted(known, trait), len(known) - 1)
                hit = known[at] == trait
                first = np.concatenate([[0], np.cumsum(hit)])[lists.offsets.to_numpy() - lists.offsets[0].as_py()]
                found = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(at[hit], pa.int32()))
                yield pa.RecordBatch.from_arrays([batch.column(0), found], ["good", "at"])

        sample = traits.select("__good", "traits").mapInArrow(places, "good boolean, at array<int>").toArrow().combine_chunks()
    at = sample["at"].combine_chunks()
    row = np.repeat(np.arange(len(at)), np.diff(at.offsets.to_numpy()))
    good_rows = sample["good"].to_numpy().astype(np.float64)
    return known, *_regression(row, at.flatten().to_numpy(), good_rows, len(known), prior)


def _regression(row: np.ndarray, trait: np.ndarray, good: np.ndarray, traits: int, prior: float, steps: int = 400) -> tuple[np.ndarray, float]:
    """Weights and intercept of a logistic regression on traits that are there or not, by gradient steps (Adam)."""
    x, mean, spread = np.append(np.zeros(traits), prior), np.zeros(traits + 1), np.zeros(traits + 1)
    for step in range(1, steps + 1):
        odds = x[-1] + np.bincount(row, weights=x[trait], minlength=len(good))
        miss = 1 / (1 + np.exp(-odds)) - good
        slope = np.append(np.bincount(trait, weights=miss[row], minlength=traits) + PENALTY * x[:-1], miss.sum())
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        x -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-9)
    return x[:-1], float(x[-1])


def _log_odds(p: Column) -> Column:
    p = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), p))
    return F.log(p / (1 - p))


def _strength(groups: DataFrame, mean: float) -> float:
    """Documents that the rate of all is worth against a group's own, from the spread of the groups' rates."""
    own = F.col("good") / F.col("n")
    spread, noise, groups_n = groups.agg(
        F.sum(F.col("n") * (own - mean) ** 2) / F.sum("n"), F.count("*") * mean * (1 - mean) / F.sum("n"), F.count("*")
    ).first()
    between = max((spread or 0) - (noise or 0), 1e-6)
    return min(max(mean * (1 - mean) / between - 1, 1.0), 1e6)


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    keep: Sequence[str] = ("doc_id",),
    id_column: str = "doc_id",
    text_column: str = "text",
    host_column: str = "source",
    path_column: str = "lang",
    labelled_rows: int = LABELLED_ROWS,
) -> DataFrame:
    """The columns ``keep`` of every document, with its probability of being good.

    ``labels`` has the id column and a boolean ``good``.  Adds ``evidence`` (log-odds from the document alone),
    ``host_rate`` and ``path_rate`` (shrunk shares of good documents among the site's others), ``p_good`` and
    ``accepted`` (``p_good`` is at least one half).  Traits are learned from at most ``labelled_rows`` labelled
    documents, and at most 20,000 traits are used; all documents are scored, by their whole texts of any length.

    Null and empty texts are judged by their layout and site.  Null hosts and paths are sites of their own.  Repeated
    rows are scored alike and repeated labels count once, as bad if any of them is.  Without labels of both kinds, all
    documents get the prior.  An empty table gives an empty result.  A kept column with the name of a result gives way
    to it.
    """
    spark = docs.sparkSession
    model = spark.sparkContext.broadcast(learn_traits(docs, labels, id_column, text_column, labelled_rows))

    def weigh(texts: pa.Array) -> Iterator[list[pa.Array]]:
        known, weights, prior = model.value
        for count, row, trait in _traits(texts):
            total = np.full(count, prior)
            if len(known):
                at = np.minimum(np.searchsorted(known, trait), len(known) - 1)
                hit = known[at] == trait
                pairs = np.unique(row[hit] * len(known) + at[hit])
                total += np.bincount(pairs // len(known), weights=weights[pairs % len(known)], minlength=count)
            yield [pa.array(total)]

    site = [F.xxhash64(F.lit(1), F.col(host_column)).alias("__host"), F.xxhash64(F.lit(2), F.col(host_column), F.col(path_column)).alias("__path")]
    results = ("evidence", "host_rate", "path_rate", "p_good", "accepted")
    keep = [c for c in keep if c not in results]
    wanted = [F.col(f"`{c}`") for c in dict.fromkeys([*keep, text_column])]
    scored = add_text_columns(docs.select(*wanted, *site), text_column, [*keep, "__host", "__path"], "__evidence double", weigh)
    with scratch_tables(spark) as scratch:
        p_good = 1 / (1 + F.exp(-F.col("__evidence")))
        paths = scored.groupBy("__host", "__path").agg(F.count("*").alias("n"), F.sum(p_good).alias("good"))
        paths = scratch.keep(paths)
        hosts = paths.groupBy("__host").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
        n, good = hosts.agg(F.sum("n"), F.sum("good")).first()
        mean = min(max((good or 0) / n, 1e-6), 1 - 1e-6) if n else 0.5
        of_host, of_path = _strength(hosts, mean), _strength(paths, mean)
        hosts = hosts.select("__host", F.col("n").alias("__host_n"), F.col("good").alias("__host_good"))
        sites = paths.withColumnsRenamed({"n": "__path_n", "good": "__path_good"}).join(hosts, "__host").drop("__host")
        sites = sites.checkpoint()
        # A list of sites within the session's broadcast limit is sent to all tasks; a longer one is joined by shuffle.
    # A document's own evidence is taken out of its site's sums, or it would count twice, and most on small sites.
    others = lambda site, strength, rate: (F.col(f"{site}_good") - p_good + strength * rate) / (F.col(f"{site}_n") - 1 + strength)
    final = F.col("__evidence") + _log_odds(F.col("__path_rate")) - math.log(mean / (1 - mean))
    return (
        scored.join(sites, "__path")
        .withColumn("__host_rate", others("__host", of_host, F.lit(mean)))
        .withColumn("__path_rate", others("__path", of_path, F.col("__host_rate")))
        .withColumn("__p_good", 1 / (1 + F.exp(-final)))
        .select(
            *[F.col(f"`{c}`") for c in keep],
            F.col("__evidence").alias("evidence"),
            F.col("__host_rate").alias("host_rate"),
            F.col("__path_rate").alias("path_rate"),
            F.col("__p_good").alias("p_good"),
            (F.col("__p_good") >= 0.5).alias("accepted"),
        )
    )
