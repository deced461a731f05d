"""Exclusive allocation: each donor to at most one recipient.

Within an (organ, city) block, whether a donor may give to a recipient depends
only on their blood groups, so people of one group are interchangeable for
counting purposes.

* ``max_served`` is a maximum bipartite matching. Collapsing each side to one
  node per blood group (capacity = how many people) turns it into a max-flow
  problem on at most a few dozen nodes per block. Spark counts the classes; a
  small per-block helper solves the flow over those counts.

* ``greedy_allocation`` serves recipients in priority order (urgency, then newest
  id); each takes the free compatible donor with the highest live score, ties to
  the lowest id. That pass is sequential inside a block, so only the rows that
  can matter enter it: the served recipients of a group are a prefix of that
  group's priority order no longer than the group's compatible supply, and the
  donors taken from a group are a prefix of that group by id no longer than the
  recipients who can reach it. Both prefixes are exact cuts, computed with
  range-partitioned positions rather than a single-task window.
"""

from __future__ import annotations

from collections import deque
from itertools import combinations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graftline.functions.scoring import DEFAULT_WEIGHTS, Weights, live_score
from graftline.operators.joins import MAX_LOOKUP_ROWS, broadcast_if_small
from graftline.operators.lookups import Lookups
from graftline.operators.pairs import CLASS, compatible_supply, donor_class_counts, recipient_class_counts
from graftline.operators.positions import ordered_positions, running
from graftline.session import materialize

# Recipients are counted in blocks of so many ids.
BLOCK_IDS = 65_536


def _edges(bridge: DataFrame) -> list[tuple[str, str]]:
    """The compatibility pairs as (donor group key, recipient group key); a measured lookup."""
    rows = bridge.limit(MAX_LOOKUP_ROWS + 1).collect()
    if len(rows) > MAX_LOOKUP_ROWS:
        raise ValueError("compatibility table too large to allocate with")
    return [(r.give_k, r.take_k) for r in rows]


def _components(edges: list[tuple[str, str]]) -> dict[str, int]:
    """Connected components of the compatibility graph: groups that can never compete for a donor are apart."""
    parent: dict[str, str] = {}

    def find(x: str) -> str:
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for give, take in edges:
        parent[find(give)] = find(take)
    roots = sorted({find(g) for g in parent})
    return {g: roots.index(find(g)) for g in parent}


def _max_flow(donors: dict[str, int], recipients: dict[str, int], edges: list[tuple[str, str]]) -> dict[tuple[str, str], int]:
    """How many donors of each group give to each recipient group when most are served (Edmonds-Karp on the group graph)."""
    nodes = ["s", "t"] + [f"d:{g}" for g in donors] + [f"r:{g}" for g in recipients]
    cap: dict[tuple[str, str], int] = {}
    adj: dict[str, set[str]] = {n: set() for n in nodes}

    def add(u, v, c):
        cap[(u, v)] = cap.get((u, v), 0) + c
        cap.setdefault((v, u), 0)
        adj[u].add(v)
        adj[v].add(u)

    total_r = sum(recipients.values())
    for g, n in donors.items():
        add("s", f"d:{g}", n)
    for g, n in recipients.items():
        add(f"r:{g}", "t", n)
    for give, take in edges:
        if give in donors and take in recipients:
            add(f"d:{give}", f"r:{take}", total_r)
    while True:
        parent = {"s": None}
        queue = deque(["s"])
        while queue and "t" not in parent:
            u = queue.popleft()
            for v in adj[u]:
                if v not in parent and cap[(u, v)] > 0:
                    parent[v] = u
                    queue.append(v)
        if "t" not in parent:
            given = {(give, take): cap.get((f"r:{take}", f"d:{give}"), 0) for give, take in set(edges)}
            return {pair: n for pair, n in given.items() if n}
        path, v = [], "t"
        while parent[v] is not None:
            path.append((parent[v], v))
            v = parent[v]
        push = min(cap[e] for e in path)
        for u, v in path:
            cap[(u, v)] -= push
            cap[(v, u)] += push


def max_served(recipients_k: DataFrame, donors_k: DataFrame, bridge: DataFrame) -> DataFrame:
    """(organ_k, city_k, organ, city, donors, recipients, max_served) per block with both sides."""
    edges = _edges(bridge)
    d = donor_class_counts(donors_k).select(*CLASS, F.lit("d").alias("side"), "bg_k", F.col("donors").alias("n"))
    r = recipient_class_counts(recipients_k).select(
        *CLASS, F.lit("r").alias("side"), "bg_k", F.col("recipients").alias("n")
    )
    counts = d.unionByName(r)

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        dn = {g: int(n) for g, n in zip(pdf.bg_k[pdf.side == "d"], pdf.n[pdf.side == "d"])}
        rn = {g: int(n) for g, n in zip(pdf.bg_k[pdf.side == "r"], pdf.n[pdf.side == "r"])}
        return pd.DataFrame(
            {
                "organ_k": [pdf.organ_k.iloc[0]],
                "city_k": [pdf.city_k.iloc[0]],
                "donors": [sum(dn.values())],
                "recipients": [sum(rn.values())],
                "max_served": [sum(_max_flow(dn, rn, edges).values())],
            }
        )

    schema = "organ_k string, city_k string, donors long, recipients long, max_served long"
    solved = counts.groupBy(*CLASS).applyInPandas(solve, schema)
    return solved.where((F.col("donors") > 0) & (F.col("recipients") > 0))


def greedy_allocation(
    recipients_k: DataFrame, donors_k: DataFrame, bridge: DataFrame, weights: Weights = DEFAULT_WEIGHTS
) -> DataFrame:
    """(recipient_id, donor_id, match_score, organ_k, city_k): one free donor per served recipient."""
    edges = _edges(bridge)
    keys = [*CLASS, "bg_k"]
    supply = compatible_supply(donors_k, bridge).select(*keys, "compatible_donors")
    r = recipients_k.select("recipient_id", "urgency_level", *keys).join(supply, keys)
    r = ordered_positions(
        r, [F.col("urgency_level").desc(), F.col("recipient_id").desc()], group=keys, name="__place"
    ).where(F.col("__place") <= F.col("compatible_donors"))
    reach = (
        r.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("__served_at_most"))
        .join(bridge, F.col("bg_k") == F.col("take_k"))
        .groupBy(*CLASS, F.col("give_k").alias("bg_k"))
        .agg(F.sum("__served_at_most").alias("__reach"))
    )
    d = donors_k.select("donor_id", *keys).join(reach, keys)
    d = ordered_positions(d, [F.col("donor_id")], group=keys, name="__place").where(
        F.col("__place") <= F.col("__reach")
    )
    rows = r.select(
        *CLASS, F.lit("r").alias("side"), F.col("recipient_id").alias("id"), "bg_k", "urgency_level"
    ).unionByName(
        d.select(*CLASS, F.lit("d").alias("side"), F.col("donor_id").alias("id"), "bg_k",
                 F.lit(None).cast("int").alias("urgency_level"))
    )
    givers: dict[str, list[str]] = {}
    for give, take in edges:
        givers.setdefault(take, []).append(give)
    bonus = weights.exact_group

    def allocate(pdf: pd.DataFrame) -> pd.DataFrame:
        donors = pdf[pdf.side == "d"].sort_values("id")
        queues = {g: deque(ids) for g, ids in donors.groupby("bg_k")["id"]}
        recips = pdf[pdf.side == "r"].sort_values(["urgency_level", "id"], ascending=[False, False])
        out_r, out_d, out_e = [], [], []
        for rid, group in zip(recips["id"], recips["bg_k"]):
            best = None
            for give in givers.get(group, ()):
                q = queues.get(give)
                if q:
                    exact = int(give == group)
                    key = (-bonus * exact, q[0])
                    if best is None or key < best[0]:
                        best = (key, give, exact)
            if best is not None:
                out_r.append(rid)
                out_d.append(queues[best[1]].popleft())
                out_e.append(best[2])
        return pd.DataFrame({"recipient_id": out_r, "donor_id": out_d, "exact": out_e})

    # Recipients and donors of different components never compete, so each
    # (organ, city, component) is allocated on its own; with the default rules the
    # two Rh signs are separate components.
    component = _components(edges)
    comp_map = F.create_map(*[x for g, c in component.items() for x in (F.lit(g), F.lit(c))])
    rows = rows.withColumn("__component", F.coalesce(comp_map[F.col("bg_k")], F.lit(-1)))
    taken = rows.groupBy(*CLASS, "__component").applyInPandas(allocate, "recipient_id long, donor_id long, exact int")
    return taken.join(recipients_k.select("recipient_id", "urgency_level", *CLASS), "recipient_id").select(
        "recipient_id",
        "donor_id",
        live_score(F.col("urgency_level"), F.col("exact"), weights).alias("match_score"),
        *CLASS,
    )


def priority_served(recipients_k: DataFrame, donors_k: DataFrame, bridge: DataFrame) -> DataFrame:
    """(recipient_id, urgency_level, organ_k, city_k, bg_k): whom a maximum matching serves when it favours priority.

    Going down the priority order, a recipient is served when it and all served so far can each
    have a different donor. By Hall's theorem, the most that can be served of the first ones is the
    least, over all sets of blood groups, of the donors for the set plus the recipients outside it.
    A recipient is served exactly when this number grows with it. So counts of those before it
    suffice, and no block is worked through in one task. The number of sets doubles with every
    group that competes for the same donors.
    """
    edges = _edges(bridge)
    part = _components(edges)
    takers = sorted({take for _, take in edges})
    column = {g: i for i, g in enumerate(sorted(part))}
    supply = donors_k.groupBy(*CLASS).agg(*[F.count_if(F.col("bg_k") == g).alias(f"__d{i}") for g, i in column.items()])
    order = [F.col("urgency_level").desc(), F.col("recipient_id").desc()]
    block = F.struct(-F.col("urgency_level"), -F.floor(F.col("recipient_id") / BLOCK_IDS))
    ahead = {f"__r{column[g]}": ("count", F.when(F.col("bg_k") == g, 1)) for g in takers}
    rows = running(recipients_k.select("recipient_id", "urgency_level", "bg_k", *CLASS), order, block, ahead, CLASS)

    def most(rivals: list[str], inside: tuple[str, ...]) -> Column:
        donors = sorted({column[give] for give, take in edges if take in inside})
        return sum([F.col(f"__d{i}") for i in donors] + [F.col(f"__r{column[g]}") for g in rivals if g not in inside], F.lit(0))

    served = F.lit(False)
    for group in takers:
        rivals = [g for g in takers if part[g] == part[group]]
        sets = [s for n in range(len(rivals) + 1) for s in combinations(rivals, n)]
        bound = lambda has: F.array_min(F.array(*[most(rivals, s) for s in sets if (group in s) == has]))
        served = F.when(F.col("bg_k") == group, bound(True) > bound(False)).otherwise(served)
    return rows.join(supply, CLASS).where(served).select("recipient_id", "urgency_level", *CLASS, "bg_k")


def priority_allocation(recipients_k: DataFrame, donors_k: DataFrame, bridge: DataFrame) -> DataFrame:
    """(recipient_id, urgency_level, donor_id): a donor of their own for as many recipients as possible, the most urgent first.

    ``priority_served`` tells whom to serve. A small flow problem over the counts of each organ and
    city then says how many donors each group gives to which. With both sides numbered within their
    groups, every recipient knows the number of its donor, and one join finds it.
    """
    edges = _edges(bridge)
    keys = [*CLASS, "bg_k"]
    served = materialize(priority_served(recipients_k, donors_k, bridge))
    counts = donor_class_counts(donors_k).withColumnRenamed("donors", "has").join(
        recipient_class_counts(served).withColumnRenamed("recipients", "needs"), keys, "full_outer"
    )

    def share(rows: pd.DataFrame) -> pd.DataFrame:
        """For each two groups, which numbers of recipients get which numbers of donors."""
        has, needs = ({g: int(n) for g, n in zip(rows.bg_k, rows[side]) if n > 0} for side in ("has", "needs"))
        taken, given, found = dict.fromkeys(needs, 0), dict.fromkeys(has, 0), []
        for (give, take), n in sorted(_max_flow(has, needs, edges).items()):
            found.append((rows.organ_k.iloc[0], rows.city_k.iloc[0], take, give, taken[take], taken[take] + n, given[give] - taken[take]))
            taken[take] += n
            given[give] += n
        return pd.DataFrame(found, columns=["organ_k", "city_k", "bg_k", "give", "after", "upto", "shift"])

    schema = "organ_k string, city_k string, bg_k string, give string, after long, upto long, shift long"
    shares = broadcast_if_small(counts.groupBy(*CLASS).applyInPandas(share, schema))
    order = [F.col("urgency_level").desc(), F.col("recipient_id").desc()]
    placed = ordered_positions(served, order, group=keys, name="place").join(shares, keys)
    placed = placed.where((F.col("place") > F.col("after")) & (F.col("place") <= F.col("upto")))
    donors = ordered_positions(donors_k.select("donor_id", *keys), [F.col("donor_id")], group=keys, name="number")
    wanted = placed.select("recipient_id", "urgency_level", *CLASS, F.col("give").alias("bg_k"), (F.col("place") + F.col("shift")).alias("number"))
    return wanted.join(donors, [*keys, "number"]).select("recipient_id", "urgency_level", "donor_id")


def served_by_group(recipients_k, donors_k, bridge, lookups: Lookups, weights: Weights = DEFAULT_WEIGHTS) -> DataFrame:
    """Per blood group: recipients, those the greedy pass and a maximum matching serve, and the difference.

    Within an organ, city and blood group, either way serves the first ones in priority order. So
    ``lost`` (served only by the matching) and ``gained`` (only by the greedy pass) follow from counts.
    """
    keys = [*CLASS, "bg_k"]
    greedy = greedy_allocation(recipients_k, donors_k, bridge, weights).select("recipient_id")
    greedy = recipients_k.join(greedy, "recipient_id", "left_semi").groupBy(*keys).agg(F.count("*").alias("greedy_served"))
    most = priority_served(recipients_k, donors_k, bridge).groupBy(*keys).agg(F.count("*").alias("max_served"))
    counts = recipient_class_counts(recipients_k).join(greedy, keys, "left").join(most, keys, "left").na.fill(0)
    more = F.col("max_served") - F.col("greedy_served")
    totals = counts.groupBy(F.col("bg_k").alias("k")).agg(
        *[F.sum(c).alias(c) for c in ("recipients", "greedy_served", "max_served")],
        F.sum(F.greatest(more, F.lit(0))).alias("lost"),
        F.sum(F.greatest(-more, F.lit(0))).alias("gained"),
    )
    return lookups.key_map("blood").join(totals, "k", "left").drop("k").na.fill(0).withColumnRenamed("v", "blood_group")


def max_served_recipients(recipients_k, donors_k, bridge, weights: Weights = DEFAULT_WEIGHTS) -> DataFrame:
    """Per block: donors, recipients, the maximum matching and what the greedy pass serves."""
    best = max_served(recipients_k, donors_k, bridge)
    greedy = greedy_allocation(recipients_k, donors_k, bridge, weights).groupBy(*CLASS).agg(
        F.count(F.lit(1)).alias("greedy_served")
    )
    names = donors_k.groupBy(*CLASS).agg(F.min("organ").alias("organ"), F.min("city").alias("city"))
    return (
        best.join(greedy, CLASS, "left")
        .join(names, CLASS)
        .select(
            "organ",
            "city",
            "donors",
            "recipients",
            "max_served",
            F.coalesce("greedy_served", F.lit(0)).alias("greedy_served"),
        )
    )
