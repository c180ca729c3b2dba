"""Mix sources to target weights with a proportionally fair schedule.

Every source's documents are dealt into blocks.  A source of weight w should have
had w * t blocks after t slots, so its block number i may not start before slot
(i - 1) / w and has to be done by slot i / w.  Taking in each slot the waiting
block with the earliest deadline keeps every source within one block of its
share at all times.  When a source has no blocks left, the others go on with
their weights scaled up, so every document is used exactly once.
"""

from __future__ import annotations

import heapq
import json
import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

Source = str | None


#: The longest schedule, in slots, that is worked out before it repeats itself.
LONGEST = 100_000


def smoothed_weights(sizes: dict[Source, int], power: float = 0.5) -> dict[Source, int]:
    """Whole weights, about 1,000 in all, that grow more slowly than the sources, so small ones are lifted."""
    lifted = {source: n**power for source, n in sizes.items()}
    total = sum(lifted.values())
    return {source: max(1, round(1000 * x / total)) for source, x in lifted.items()}


def whole_shares(weights: dict[Source, float]) -> dict[Source, int]:
    """The smallest whole numbers in the exact ratio of the weights, as these are written in decimals."""
    exact = {s: Fraction(str(w)) for s, w in weights.items()}
    unit = math.lcm(*(w.denominator for w in exact.values()))
    whole = {s: int(w * unit) for s, w in exact.items()}
    common = math.gcd(*whole.values())
    if sum(whole.values()) // common > LONGEST:
        raise ValueError(f"the weights' ratio needs more than {LONGEST} slots; give rounder weights")
    return {s: w // common for s, w in whole.items()}


def earliest_deadline_first(shares: dict[Source, int]) -> list[Source]:
    """Which source each slot of a period belongs to."""
    period = sum(shares.values())
    names = sorted(shares, key=lambda s: (s is None, s or ""))
    released, coming, slots = [], [(0, k, 1) for k in range(len(names))], []
    heapq.heapify(coming)
    for t in range(period):
        while coming and coming[0][0] <= t:
            _, k, i = heapq.heappop(coming)
            heapq.heappush(released, (-(-i * period // shares[names[k]]), k, i))
        _, k, i = heapq.heappop(released)
        slots.append(names[k])
        if i < shares[names[k]]:
            heapq.heappush(coming, (i * period // shares[names[k]], k, i + 1))
    return slots


def phases(blocks: dict[Source, int], weights: dict[Source, float]) -> list[dict]:
    """The schedule as a row for each source and phase; a phase ends when a source runs out.

    A source's block number b (from 0) with ``first <= b < last`` stands in slot
    ``start + (b - first) // share * period + slots[(b - first) % share]``.
    """
    left, used, start, rows = {s: n for s, n in blocks.items() if n}, dict.fromkeys(blocks, 0), 0, []
    while left:
        shares = whole_shares({s: weights[s] for s in left})
        period = sum(shares.values())
        slots = earliest_deadline_first(shares)
        places: dict[Source, list[int]] = {s: [] for s in left}
        for t, s in enumerate(slots):
            places[s].append(t)
        last = min((n - 1) // shares[s] * period + places[s][(n - 1) % shares[s]] for s, n in left.items())
        rounds, rest = divmod(last + 1, period)
        for s in list(left):
            taken = rounds * shares[s] + sum(t < rest for t in places[s])
            span = {"first": used[s], "last": used[s] + taken, "start": start, "share": shares[s], "period": period, "slots": places[s]}
            rows.append({"source": s} | span)
            used[s] += taken
            left[s] -= taken
            if not left[s]:
                del left[s]
        start += last + 1
    return rows


SPANS = "array<struct<first: long, last: long, start: long, share: long, period: long, slots: array<int>>>"


def small_table(spark: SparkSession, rows: list[dict], columns: str) -> DataFrame:
    """A few rows that the driver made, as a table that needs no Python on executors."""
    return spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), f"array<struct<{columns}>>")))


def mix(
    documents: DataFrame, weights: dict[Source, float] | None = None, block: int = 16, part: int = 1000
) -> DataFrame:
    """Give every row of ``documents`` its place in the mixture.

    ``weights`` names the sources' target weights (a source it leaves out, or
    all if it is None, get weights after the square root of their number of
    documents, 1,000 in all; null is a source too).  Documents of a source are ordered by a hash of doc_id and
    dealt into blocks of ``block``.  Adds to all columns: mix_slot (the block's
    place, from 0), mix_release and mix_deadline (the slots it had to lie
    between), and mix_position (the document's, unique and ascending; gaps
    stand behind blocks that are not full); columns of these names are replaced.  ``part`` documents or so are ranked
    together, so that a source of any size is spread over many tasks.
    """
    spark = documents.sparkSession
    sizes = {r.source: r.n for r in documents.groupBy("source").agg(F.count("*").alias("n")).collect()}  # one row a source
    weights = smoothed_weights(sizes) | {s: w for s, w in (weights or {}).items() if s in sizes}
    if any(w <= 0 for w in weights.values()):
        raise ValueError("weights must be above zero")
    schedule = phases({s: -(-n // block) for s, n in sizes.items()}, weights)
    parts = small_table(
        spark, [{"mix_source": s, "mix_parts": -(-n // part)} for s, n in sizes.items()], "mix_source: string, mix_parts: long"
    )
    spans = small_table(
        spark,
        [{"span_source": s, "mix_spans": [x for x in schedule if x["source"] == s]} for s in sizes],
        f"span_source: string, mix_spans: {SPANS}",
    )
    # The given columns travel in one, so that none can clash with those worked with here.
    rows = documents.select("source", "doc_id", F.struct("*").alias("row"))
    rows = rows.join(F.broadcast(parts), F.col("source").eqNullSafe(F.col("mix_source")))
    rows = rows.withColumn("mix_hash", F.xxhash64("doc_id")).withColumn("mix_part", F.expr("pmod(mix_hash, mix_parts)"))
    before = Window.partitionBy("source").orderBy("mix_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("source", "mix_part").agg(F.count("*").alias("n")).select(
        F.col("source").alias("of_source"), F.col("mix_part").alias("of_part"),
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("mix_before"),
    )
    within = Window.partitionBy("source", "mix_part").orderBy("mix_hash", "doc_id")
    ranked = (
        rows.withColumn("mix_rank", F.row_number().over(within) - 1)
        .join(offsets, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("mix_part") == F.col("of_part")))
        .withColumn("mix_rank", F.col("mix_rank") + F.col("mix_before"))
        .withColumn("mix_block", F.expr(f"mix_rank div {block}"))
    )
    placed = ranked.join(F.broadcast(spans), F.col("source").eqNullSafe(F.col("span_source"))).withColumn(
        "mix_span", F.expr("filter(mix_spans, s -> s.first <= mix_block and mix_block < s.last)[0]")
    )
    i, share = "(mix_block - mix_span.first)", "mix_span.share"
    slot = f"mix_span.start + {i} div {share} * mix_span.period + mix_span.slots[cast({i} % {share} as int)]"
    added = {
        "mix_slot": slot,
        "mix_release": f"mix_span.start + {i} * mix_span.period div {share}",
        "mix_deadline": f"mix_span.start + (({i} + 1) * mix_span.period + {share} - 1) div {share}",
        "mix_position": f"({slot}) * {block} + mix_rank % {block}",
    }
    return placed.select(
        *(F.col("row").getField(c).alias(c) for c in documents.columns if c not in added),
        *(F.expr(e).alias(name) for name, e in added.items()),
    )
