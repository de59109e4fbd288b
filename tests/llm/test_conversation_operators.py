"""Repair, prefix trie and exact search on small rows that the tests make up."""

import hashlib
import itertools
import random
from collections import defaultdict

import numpy as np
import pytest
from starforge.llm import conversation_repair, digests, exact_search, prefix_trie

TURNS = "conv_id long, turn long, role string, text string, stretch string, path string"


def cheapest(initials, faults):
    """(cost, edits) of the best repair, from a plain search over all edit sequences of bounded cost."""
    best = None
    reached = {(0, "", "")}
    ways = [(0, "", 0, "")]
    while ways:
        grown = []
        for cost, edits, at, last in ways:
            if at == len(initials) and last in ("", "a"):
                best = min(best or (cost, edits), (cost, edits))
            item = (at, last)
            for value, (to, role) in conversation_repair.deductions(initials, faults, item, (cost, edits)):
                if value[0] <= 3 * len(initials) and (to, role, value[1]) not in reached:
                    reached.add((to, role, value[1]))
                    grown.append((*value, to, role))
        ways = grown
    return best


def test_agenda_finds_the_least_of_all_repairs():
    for n in range(4):
        for initials in itertools.product("sua-", repeat=n):
            for faults in itertools.product(".bt", repeat=n):
                shape = "".join(initials), "".join(faults)
                found = conversation_repair.lightest(*shape, "")
                assert min(found[last] for last in ("", "a") if last in found) == cheapest(*shape)


@pytest.fixture(scope="module")
def talks(spark):
    """Made-up chat turns: shared openings, nulls, repeated rows and numbers, a long conversation."""
    rng = random.Random(5)
    rows = []
    for conv in range(60):
        rows += [(conv, t, "system" if t == 0 and conv % 3 else rng.choice(["user", "assistant"]), rng.choice("ab") + rng.choice(["", ".", "?"]), "x", "y") for t in range(rng.randint(1, 7))]
    rows += [(99, t, ("user", "assistant")[t % 2], f"turn {t}.", "x", "y") for t in range(700)]
    rows += [(98, None, "user", "Hello.", "x", "y"), (98, 3, None, None, "x", "y"), (98, 3, "tool", "", "x", "y"), (98, 3, "tool", "", "x", "y")]
    rows += [(None, 0, "user", "Nobody's.", "x", "y"), (97, None, None, None, None, None)]
    return spark.createDataFrame(rows, TURNS)


def test_stretches_do_not_change_the_repair(spark, talks):
    def results(length):
        edits, totals = conversation_repair.repair(talks, length)
        texts = defaultdict(list)
        for r in edits.orderBy("conv_id", "stretch", "place").collect():
            texts[r["conv_id"]].append((r["edit"], r["turn"], r["role"], r["text"]))
        return dict(texts), {r["conv_id"]: tuple(r) for r in totals.collect()}

    edits, totals = results(256)
    assert results(2) == (edits, totals)
    assert totals[99][1:] == (0, 0, 0, 0, 0, 0, "K" * 700)
    for conv, found in edits.items():
        roles = "".join(role[0] for edit, _, role, _ in found if edit != "D")
        assert roles.removeprefix("s") == "ua" * (len(roles) // 2)
        assert "".join(f[0] for f in found) == totals[conv][-1]
    assert set(totals) == set(range(60)) | {97, 98, 99}
    nothing, none = conversation_repair.repair(talks.where("conv_id < 0"))
    assert nothing.count() == none.count() == 0


def test_trie_is_the_same_in_one_shard_and_in_many(spark, talks):
    more = spark.createDataFrame([(200,), (97,), (None,)], "conv_id long").union(talks.select("conv_id"))
    whole, ends = prefix_trie.prefix_trie(talks, more)
    cut, same = prefix_trie.prefix_trie(talks, more, turns_per_shard=9)
    assert sorted(whole.collect(), key=repr) == sorted(cut.collect(), key=repr)
    assert sorted(ends.collect()) == sorted(same.collect())
    root = whole.where("depth = 0").first()
    assert (root["n_convs"], root["end"], root["parent_conv_id"]) == (64, 200, None)
    assert whole.where("depth > 0").agg({"n_children": "sum"}).first()[0] + root["n_children"] == whole.count() - 1
    assert prefix_trie.prefix_trie(talks.where("conv_id < 0"))[0].count() == 0


def test_digest_streams_across_batches(spark):
    rows = [(k, i, f"{k}-{i}") for k in (1, 2) for i in range(25_000)]
    found = digests.joined_sha256(spark.createDataFrame(rows, "k long, i long, piece string"), "k", ["i"], ",").collect()
    joined = {k: hashlib.sha256(",".join(f"{k}-{i}" for i in range(25_000)).encode()).hexdigest() for k in (1, 2)}
    assert {r["k"]: r["sha256"] for r in found} == joined and len(found) == 2


def test_products_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(1500, 20)) * rng.lognormal(sigma=0.7, size=(1500, 1))
    vectors[100:160] = vectors[40]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    odd = [(3001, None, 1), (3003, [float("nan")] * 20, 1), (3004, [1.0, None], 1), (3005, [1.0], 1), (None, [1.0] * 20, 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, block int")
    whole = np.floor(64 * vectors).astype("i8")
    expected = []
    for q in range(0, 1500, 20):
        score = whole @ whole[q]
        best = [int(i) for i in np.lexsort((np.arange(1500), -score)) if i != q][:20]
        expected += [(q, n + 1, i, int(score[i])) for n, i in enumerate(best)]
    for size in (8192, 200):
        found = exact_search.largest_products(exact_search.quantised(table), rows=size, asked=30, step=6)
        assert sorted(map(tuple, found.collect())) == expected
    few = exact_search.largest_products(exact_search.quantised(table.where("vec_id < 5")))
    assert [r["vec_id"] for r in few.orderBy("rank").collect()] == sorted(range(1, 5), key=lambda i: (-int(whole[0] @ whole[i]), i))
    assert exact_search.largest_products(exact_search.quantised(table.where("vec_id < 0"))).count() == 0
