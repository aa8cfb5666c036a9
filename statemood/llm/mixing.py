"""Mix documents from several sources so that each source's words come near a target."""

from __future__ import annotations

import json
from collections import deque
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from statemood.catalog import table_path
from statemood.llm.texts import WORD, kept, shielded

WEIGHTS = (3, 1, 2)
SHARE = Fraction(3, 2)
MAX_COPIES = 2
SEED = 17
# Distinct sets of sources that the flow is solved for; their totals, and
# nothing of single documents, come to Spark's driver.
MAX_PATTERNS = 100_000


def source_targets(sizes: dict[str | None, int], weights: tuple[int, ...] = WEIGHTS,
                   share: Fraction = SHARE, most: int = MAX_COPIES) -> dict[str | None, Fraction]:
    """Split ``share`` of all sizes among the sources by weight, none above ``most`` times its size.

    Sources take the weights in code-point order, null last, over and over.
    What a full source can't take is shared among the others by weight.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, open_, targets = share * sum(sizes.values()), list(order), {}
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = [s for s in open_ if unit * weight[s] > most * sizes[s]]
        if not full:
            targets |= {s: unit * weight[s] for s in open_}
            break
        targets |= {s: Fraction(most * sizes[s]) for s in full}
        left -= sum(targets[s] for s in full)
        open_ = [s for s in open_ if s not in targets]
    return targets


def route_words(patterns: list[tuple[list[str | None], int]], quotas: dict[str | None, int],
                most: int = MAX_COPIES) -> list[dict[str | None, int]]:
    """Words that each pattern gives to each of its sources, by min-cost flow.

    A pattern is a set of sources that share documents, with its words. Its
    words can be taken ``most`` times, each time at a higher cost, so nothing is
    repeated while fresh words can fill a quota. Augments along cheapest paths
    until the quotas are filled or no words are left.
    """
    names = {s: 1 + len(patterns) + i for i, s in enumerate(quotas)}
    start, end = 0, 1 + len(patterns) + len(names)
    arcs: list[list[int]] = []  # to, room, cost; an arc's reverse is its neighbour
    out: list[list[int]] = [[] for _ in range(end + 1)]

    def arc(a: int, b: int, room: int, cost: int) -> None:
        for x, y, r, c in ((a, b, room, cost), (b, a, 0, -cost)):
            out[x].append(len(arcs))
            arcs.append([y, r, c])

    gives = []
    for i, (sources, size) in enumerate(patterns, 1):
        for copy in range(1, most + 1):
            arc(start, i, size, copy * copy)
        gives.append({})
        for source in sources:
            if source in names:
                gives[-1][source] = len(arcs)
                arc(i, names[source], most * size, 0)
    for source, quota in quotas.items():
        arc(names[source], end, quota, 0)
    while True:
        cost, came, queue, waiting = {start: 0}, {}, deque([start]), {start}
        while queue:
            node = queue.popleft()
            waiting.discard(node)
            for e in out[node]:
                to, room, price = arcs[e]
                if room and cost[node] + price < cost.get(to, 1 << 60):
                    cost[to], came[to] = cost[node] + price, e
                    if to not in waiting:
                        waiting.add(to)
                        queue.append(to)
        if end not in came:
            break
        path, node = [], end
        while node != start:
            path.append(came[node])
            node = arcs[came[node] ^ 1][0]
        room = min(arcs[e][1] for e in path)
        for e in path:
            arcs[e][1] -= room
            arcs[e ^ 1][1] += room
    return [{s: arcs[e ^ 1][1] for s, e in g.items() if arcs[e ^ 1][1]} for g in gives]


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def seeded(seed: int = SEED) -> Column:
    """The place of a document in the draw."""
    return F.xxhash64(F.lit(seed), F.col("doc_id").cast("long"), F.col("text"))


def pattern_of(sources: Column) -> Column:
    """A set of source names, null among them, as text that tells all sets apart."""
    return F.to_json(F.array_sort(F.array_distinct(sources)), {"ignoreNullFields": "false"})


def _fill(sized: DataFrame, needs: list[tuple]) -> list[Row]:
    """How far along the draw each need gets before a document is too large for it.

    A need is (pattern, turn, start, limit, rest): it takes documents from the
    place ``start`` on, none above ``limit`` words, up to ``rest`` words. Gives
    the place of the first that doesn't fit (null if all do) and the words still
    missing there; a need without any such documents gives no row.
    """
    needed = F.broadcast(sized.sparkSession.createDataFrame(
        needs, "pattern string, turn int, start long, limit long, rest long"))
    rows = (sized.join(needed, "pattern").where("place >= start and size <= `limit`")
            .withColumn("range", F.shiftright("place", 52)))
    # Sums over 4,096 ranges of places find the range in which each need ends ...
    key = ["pattern", "turn", "rest"]
    before = F.coalesce(F.sum("size").over(Window.partitionBy(key).orderBy("range").rowsBetween(
        Window.unboundedPreceding, -1)), F.lit(0))
    ranges = rows.groupBy(*key, "range").agg(F.sum("size").alias("size")).withColumn("before", before)
    ends = ranges.where("before <= rest and rest < before + size").drop("size")
    # ... and only that range's documents are put in order.
    reached = F.col("before") + F.sum("size").over(Window.partitionBy(key).orderBy("place"))
    inside = (rows.join(F.broadcast(ends), [*key, "range"]).groupBy(*key, "before", "place")
              .agg(F.sum("size").alias("size")).withColumn("reached", reached)
              .groupBy(*key, "before").agg(
                  F.min(F.when(F.col("reached") > F.col("rest"), F.col("place"))).alias("blocked"),
                  F.max(F.when(F.col("reached") <= F.col("rest"), F.col("reached"))).alias("reached"))
              .select(*key, "blocked", F.coalesce("reached", "before").alias("taken")))
    return (ranges.groupBy(*key).agg(F.sum("size").alias("all"))
            .join(F.broadcast(inside), key, "left")
            .select("pattern", "turn", "blocked", (F.col("rest") - F.coalesce("taken", "all")).alias("missing"))
            .collect())


def is_taken(steps: Column, place: Column, size: Column) -> Column:
    """Whether one of a turn's steps takes a document."""
    return F.exists(steps, lambda s: (place >= s["start"]) & (size <= s["limit"])
                    & (s["blocked"].isNull() | (place < s["blocked"])))


def draw_plan(sized: DataFrame, routed: dict[str, tuple[int, dict[str | None, int]]]) -> DataFrame:
    """How often to take the documents of each pattern, by their place in the draw.

    ``sized`` has pattern, place and size; ``routed`` each pattern's words and
    what its sources take of them. The sources take turns along the documents in
    the order of ``place``, starting over when all are taken. So a document's
    copies follow from comparing its place with where each source's turn ends,
    and no document needs to be shuffled or looked up. The last turn passes over
    documents that are too large for what is missing and goes on with smaller
    ones, until less than a thousandth of the pattern's words is missing or
    nothing fits. Then it adds the one document that comes closest, if any does.
    """
    spark, turns, needs = sized.sparkSession, {}, []
    for pattern, (size, takes) in routed.items():
        so_far = 0
        for turn, (source, words) in enumerate(takes.items()):
            so_far += words
            turns[pattern, turn] = {"source": source, "whole": so_far // size, "missing": so_far % size,
                                    "last": turn == len(takes) - 1, "steps": [], "extra": None}
            needs.append((pattern, turn, -(1 << 63), (1 << 63) - 1, so_far % size))
    while needs:
        asked, needs = {n[:2]: n for n in needs}, []
        for row in _fill(sized, list(asked.values())):
            turn, (*_, start, limit, _) = turns[row.pattern, row.turn], asked[row.pattern, row.turn]
            turn["steps"].append((start, limit, row.blocked))
            turn["missing"] = row.missing
            if turn["last"] and row.blocked is not None and row.missing * 1000 > routed[row.pattern][0]:
                needs.append((row.pattern, row.turn, row.blocked + 1, row.missing, row.missing))
    steps = "array<struct<start: long, limit: long, blocked: long>>"
    short = [(p, t["missing"], t["steps"]) for (p, _), t in turns.items() if t["last"] and t["missing"]]
    off = F.abs(F.col("size") - F.col("missing"))
    closest = (sized.join(F.broadcast(spark.createDataFrame(short, f"pattern string, missing long, steps {steps}")),
                          "pattern")
               .where(off < F.col("missing")).where(~is_taken(F.col("steps"), F.col("place"), F.col("size")))
               .groupBy("pattern").agg(F.min(F.struct(off, "place")).alias("best"))
               .select("pattern", F.col("best.place").alias("extra")).collect())
    extra = {r.pattern: r.extra for r in closest}
    plans: dict[str, list[tuple]] = {}
    for (pattern, _), t in turns.items():
        plans.setdefault(pattern, []).append(
            (t["source"], t["whole"], t["steps"], extra.get(pattern) if t["last"] else None))
    return spark.createDataFrame(
        list(plans.items()),
        f"pattern string, turns array<struct<source: string, whole: long, steps: {steps}, extra: long>>")


def with_copies(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Add ``copies`` (in all) and ``copies_by_source`` to rows that have pattern, place and size."""
    def upto(turn: Column) -> Column:
        place = F.col("place")
        return (turn["whole"] + is_taken(turn["steps"], place, F.col("size")).cast("long")
                + F.coalesce((place == turn["extra"]).cast("long"), F.lit(0)))
    taken = F.transform("turns", upto)
    own = F.transform("turns", lambda t, i: F.struct(
        t["source"].alias("source"),
        (upto(t) - F.when(i > 0, F.get(taken, i - 1)).otherwise(0)).alias("copies")))
    return (docs.join(F.broadcast(plan), "pattern", "left")
            .withColumns({"copies": F.coalesce(F.try_element_at(taken, F.lit(-1)), F.lit(0)),
                          "copies_by_source": own}).drop("turns"))


def plan_mix(docs: DataFrame, sources: Column, most: int = MAX_COPIES) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Sizes of the documents, the draw, and the sources with source_size and target.

    ``sources`` is an array of the sources that a document belongs to; those
    with several can serve any of them. Null texts have size 0 and are never
    needed. Repeated rows are drawn alike.
    """
    spark = docs.sparkSession
    sized = kept(docs.select(F.col("doc_id").cast("long"), pattern_of(sources).alias("pattern"),
                             seeded().alias("place"), word_count().alias("size")), "sizes")
    totals = sized.groupBy("pattern").agg(F.sum("size").alias("size")).limit(MAX_PATTERNS + 1).collect()
    if len(totals) > MAX_PATTERNS:
        raise ValueError(f"more than {MAX_PATTERNS} different sets of sources")
    patterns = sorted((r.pattern, r.size) for r in totals)
    members = [json.loads(p) for p, _ in patterns]
    sizes: dict[str | None, int] = {}
    for names, (_, size) in zip(members, patterns):
        for name in names:
            sizes[name] = sizes.get(name, 0) + size
    targets = source_targets(sizes, most=most)
    routes = route_words([(m, size) for m, (_, size) in zip(members, patterns)],
                         {s: round(t) for s, t in targets.items()}, most)
    plan = draw_plan(sized, {p: (size, takes) for (p, size), takes in zip(patterns, routes) if takes})
    table = spark.createDataFrame([(s, sizes[s], float(t)) for s, t in targets.items()],
                                  "source string, source_size long, target double")
    return sized, plan, table


def mix_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents of the mix: each row as often as it is drawn, with its columns."""
    source = F.array(F.col("source").cast("string"))
    _, plan, _ = plan_mix(docs, source)
    rows, columns = shielded(docs, "doc_id", "text", "source")
    placed = rows.withColumns({"pattern": pattern_of(source), "place": seeded(), "size": word_count()})
    return (with_copies(placed, plan).where("copies > 0")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
            .select(*columns))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of every document, beside its source's target."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    sized, plan, sources = plan_mix(docs, F.array("source"))
    sources = sources.withColumn("pattern", pattern_of(F.array("source")))
    return (with_copies(sized, plan).join(F.broadcast(sources), "pattern")
            .select("doc_id", "size", "source_size", "target",
                    (F.col("copies") * F.col("size")).alias("taken"), "source"))
