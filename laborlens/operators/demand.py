"""Skills that are asked for together, the order in which to learn them, and months in which demand changed level."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from laborlens.operators.dictionary import dictionary_terms
from laborlens.operators.skills import mentions_by_month, tag_postings_with_skills
from laborlens.workspace import ensure_checkpoint_dir

BITS_HELD = 1 << 25  # by a task while it counts sets: 4 MB


def number_terms(terms: list[str]):
    """A function on batches of skill_tags: the tags as places in ``terms``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tags = batch["skill_tags"]
            places = pc.index_in(tags.flatten(), value_set=pa.array(terms, tags.type.value_type))
            ends = np.concatenate([[0], np.cumsum(pc.list_value_length(tags).to_numpy())])
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array(ends, pa.int32()), places)], ["places"])

    return run


def count_sets(sets: np.ndarray):
    """A function on batches of places: how many rows hold all places of each row of ``sets``.

    Each place has one bit for every row of the batch, so a set is counted by joining the bits of its places.
    """
    used, columns = np.unique(sets, return_inverse=True)
    columns = columns.reshape(sets.shape)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(sets), np.int64)
        for batch in batches:
            places = batch["places"].flatten().to_numpy()
            rows = pc.list_parent_indices(batch["places"]).to_numpy()
            at = np.minimum(np.searchsorted(used, places), len(used) - 1)
            known = used[at] == places
            held = np.zeros((len(used), -(-len(batch) // 64) * 64), bool)
            held[at[known], rows[known]] = True
            bits = np.packbits(held, axis=1).view(np.uint64)
            step = max(1, BITS_HELD // held.shape[1])
            for start in range(0, len(sets), step):
                part = columns[start : start + step]
                together = bits[part[:, 0]]
                for column in part.T[1:]:
                    together &= bits[column]
                counts[start : start + step] += np.bitwise_count(together).sum(axis=1, dtype=np.int64)
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], ["at", "n"])

    return run


def longer_sets(sets: Iterable[tuple[int, ...]]) -> list[tuple[int, ...]]:
    """Sets with one place more, all of whose parts are among ``sets`` (sorted places, all of one size)."""
    known, ends = set(sets), defaultdict(list)
    for own in sorted(known):
        ends[own[:-1]].append(own[-1])
    grown = ((*start, a, b) for start, last in ends.items() for a, b in combinations(last, 2))
    return [own for own in grown if all(part in known for part in combinations(own, len(own) - 1))]


def frequent_skill_sets(postings: DataFrame, dictionary: DataFrame, least_share: float = 0.02, least_postings: int = 5) -> DataFrame:
    """Sets of three or more terms that at least this share and number of computing postings mention together.

    Sets grow by one term at a time, as a set is only frequent if all its parts are.  The text is read once; each
    further size counts its sets in one pass over the documents' term numbers.  ``lift`` compares a set's share with
    what it would be if its terms had nothing to do with each other.
    """
    spark = postings.sparkSession
    ensure_checkpoint_dir(spark)
    terms = sorted(r.term for r in dictionary_terms(dictionary).collect())
    tags = tag_postings_with_skills(postings, dictionary).select("skill_tags").mapInArrow(number_terms(terms), "places array<int>").checkpoint()
    total = tags.count()
    least = max(least_postings, math.ceil(least_share * total * (1 - 1e-12)))
    single = tags.select(F.explode("places").alias("place")).groupBy("place").count().filter(F.col("count") >= least).collect()
    own_share = {r.place: r["count"] / total for r in single}
    rows, sets = [], longer_sets((place,) for place in own_share)
    while sets:
        counted = tags.mapInArrow(count_sets(np.array(sets, np.int32)), "at long, n long").groupBy("at").agg(F.sum("n").alias("n"))
        frequent = {sets[r.at]: r.n for r in counted.filter(F.col("n") >= least).collect()}
        rows += [(" ".join(terms[i] for i in own), len(own), n, n / total, n / total / math.prod(own_share[i] for i in own))
                 for own, n in frequent.items() if len(own) > 2]
        sets = longer_sets(frequent)
    return spark.createDataFrame(rows, "skills string, size int, postings long, share double, lift double")


def learning_path(postings: DataFrame, dictionary: DataFrame, known: Iterable[str] = ("java", "sql"), steps: int = 10) -> DataFrame:
    """The order in which to learn further terms so that each brings the most further computing postings within reach.

    An id is within reach when all terms of one of its postings are known.  Ids with the same choices of terms are
    counted together first, so that each step looks at distinct choices only.
    """
    spark = postings.sparkSession
    ensure_checkpoint_dir(spark)
    choices = (
        tag_postings_with_skills(postings, dictionary).filter("n_tags > 0")
        .groupBy("id").agg(F.sort_array(F.collect_set("skill_tags")).alias("choices"))
        .groupBy("choices").agg(F.count("*").alias("ids")).checkpoint()
    )
    terms = {r.term for r in dictionary_terms(dictionary).collect()}
    have = sorted({k.strip().lower() for k in known} & terms)
    rows = []

    def missing(own: list[str]):
        return F.transform("choices", lambda tags: F.array_except(tags, F.array(*map(F.lit, own)).cast("array<string>")))

    reachable = choices.filter(F.exists(missing(have), lambda m: F.size(m) == 0)).agg(F.coalesce(F.sum("ids"), F.lit(0))).first()[0]
    for step in range(1, steps + 1):
        left = choices.select(missing(have).alias("missing"), "ids").filter(~F.exists("missing", lambda m: F.size(m) == 0))
        last_ones = F.array_distinct(F.flatten(F.filter("missing", lambda m: F.size(m) == 1)))
        best = left.select(F.explode(last_ones).alias("term"), "ids").groupBy("term").agg(F.sum("ids").alias("opened")).orderBy(
            F.desc("opened"), "term").first()
        if best is None:
            break
        have.append(best.term)
        reachable += best.opened
        rows.append((step, best.term, best.opened, reachable))
    return spark.createDataFrame(rows, "step int, term string, opened long, reachable long")


def best_periods(months: list[str], documents: list[int], mentions: list[int]) -> list[tuple]:
    """Divide months into periods of steady demand: from and to month, documents, mentions, share and its change.

    Of all divisions it takes that with the least deviance plus 2 ln(months) for each period.
    """
    def cost(n: int, a: int) -> float:
        return -2 * sum(x * math.log(x / n) for x in (a, n - a) if x)

    all_n, all_a = [0], [0]
    for n, a in zip(documents, mentions, strict=True):
        all_n.append(all_n[-1] + n)
        all_a.append(all_a[-1] + a)
    penalty = 2 * math.log(len(months))
    best = [(0.0, 0, 0)]  # cost, periods, and where the last one begins
    for end in range(1, len(months) + 1):
        options = [(best[begin][0] + cost(all_n[end] - all_n[begin], all_a[end] - all_a[begin]) + penalty, best[begin][1] + 1, begin)
                   for begin in range(end)]
        least = min(options)[0]
        best.append(min((o for o in options if o[0] <= least + 1e-9 * (1 + abs(least))), key=lambda o: o[1:]))
    cuts, end = [], len(months)
    while end:
        cuts.append((best[end][2], end))
        end = best[end][2]
    out, before = [], None
    for begin, end in reversed(cuts):
        n, a = all_n[end] - all_n[begin], all_a[end] - all_a[begin]
        out.append((months[begin], months[end - 1], n, a, a / n, None if before is None else a / n - before))
        before = a / n
    return out


def skill_demand_breaks(postings: DataFrame, dictionary: DataFrame) -> DataFrame:
    """The periods in which demand for each mentioned term kept its level, with the change from the one before.

    All postings are reduced to one row for each month and term by Spark; the search runs over a term's months.
    """
    monthly = mentions_by_month(postings, dictionary)
    month = F.struct("feedMonth", "postings")
    series = monthly.groupBy("term").agg(F.sort_array(F.collect_list(month)).alias("own"))
    every = F.max(F.when(F.col("term").isNull(), F.col("own"))).over(Window.partitionBy())  # one row for each term
    kind = "array<struct<from_month:string,to_month:string,documents:bigint,postings:bigint,share:double,change:double>>"

    @F.udf(kind)
    def periods(every, own):
        mentions = {m.feedMonth: m.postings for m in own}
        return best_periods([m.feedMonth for m in every], [m.postings for m in every], [mentions.get(m.feedMonth, 0) for m in every])

    return series.withColumn("every", every).filter(F.col("term").isNotNull()).select(
        "term", F.posexplode(periods("every", "own")).alias("place", "found")).select("term", (F.col("place") + 1).alias("period"), "found.*")
