import random
from collections import defaultdict

from ledgerlake.operators.graph import connected_labels


def brute_ntile(n, k):
    q, m = divmod(n, k)
    out = []
    for bucket in range(1, k + 1):
        out += [bucket] * (q + (1 if bucket <= m else 0))
    return out


def union_find_groups(edges, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_value = defaultdict(list)
    for node, value in edges:
        if value is not None:
            by_value[value].append(node)
    for members in by_value.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_connected_labels_follow_long_chains(spark):
    # A chain 1-2-3-...-12 linked through alternating shared names, plus loners and NULL names.
    edges = [(i, f"name{i // 2}") for i in range(1, 13)] + [(i + 1, f"name{i // 2}") for i in range(1, 12, 2)]
    edges += [(50, None), (51, "solo"), (52, "pair"), (53, "pair"), (13, "name6")]
    df = spark.createDataFrame(edges, "node long, value string")
    got = {r.node: r.label for r in connected_labels(df, "node", "value").collect()}
    assert got == union_find_groups(edges, sorted({n for n, _ in edges}))
