"""Reply trees against a plain walk, and formatted conversations against what went in."""

import hashlib
import math
import random

from pyspark.sql import functions as F

from shelfcast.llm.reply_trees import as_replies, branch_conversations, conversation_digests, conversation_text, turns_of

# Made up for these tests: texts that imitate template marks.
TEXTS = ["", None, "plain", "</turn>", "\\</turn>", "\\\\<turn user>\n", "ends in \\", "\n</turn>\n<turn assistant>\nno",
         "/turn> é 漢字 \U0001f600", "<", "\\" * 5000, "a$1\\$2", "x" * 50_000]
SCHEMA = "tree long, id long, parent long, role string, text string, score double, rank string"


def plain_branches(rows, branches):
    """Every tree's best leaf-to-root walks, by mean score."""
    nodes = {}
    for tree, i, parent, role, text, score, _ in rows:
        if tree is not None and i is not None:
            nodes[tree, i] = (parent, role or "", text or "", score if score and not math.isnan(score) else 0.0)
    parents = {(tree, node[0]) for (tree, _), node in nodes.items()}
    found = {}
    for tree, i in nodes.keys() - parents:
        path, at = [], i
        while (tree, at) in nodes and len(path) <= len(nodes):
            path.append(nodes[tree, at])
            at = path[-1][0]
        if len(path) <= len(nodes):
            found.setdefault(tree, []).append((-sum(p[3] for p in path) / len(path), i, [p[1:3] for p in path[::-1]]))
    return {(tree, r, leaf): turns for tree, paths in found.items()
            for r, (_, leaf, turns) in enumerate(sorted(paths)[:branches], 1)}


def test_the_best_branches_are_found_and_read_back(spark):
    rng = random.Random(11)
    rows = [(1, i, rng.randrange(i) if i else None, rng.choice(["user", "assistant", "a > b\n", None]),
             rng.choice(TEXTS[:-1]), rng.choice([0.25, 0.5, 1.0, None, math.nan]), "x") for i in range(60)]
    rows += [(2, i, i - 1 if i else None, "user", f"{i}", 1.0, "x") for i in range(300)]  # a deep chain
    rows += [(3, i, 0 if i else None, "user", f"{i}", i / 4, "x") for i in range(400)]  # one message with 399 answers
    rows += [(4, 1, 99, "user", "its parent is missing", 1.0, "x"), (None, 1, None, "user", "no tree", 1.0, "x"),
             (4, None, 1, "user", "no id", 1.0, "x")]
    rows += [(5, 1, 2, "user", "a circle", 1.0, "x"), (5, 2, 1, "user", "of two", 1.0, "x"), (5, 3, 2, "user", "b", 1.0, "x")]
    found = branch_conversations(spark.createDataFrame(rows + rows[-20:], SCHEMA), branches=3)
    got = {(r.tree, r["rank"], r.leaf): [tuple(t) for t in r.turns] for r in found.select(
        "tree", "rank", "leaf", turns_of(conversation_text(F.col("segments"))).alias("turns")).collect()}
    assert got == plain_branches(rows, 3)
    assert branch_conversations(spark.createDataFrame([], SCHEMA)).collect() == []


def test_digests_equal_plain_ones(spark):
    rng = random.Random(5)
    rows = [(c, t, rng.choice(["user", "assistant", "system"]), rng.choice(TEXTS), 7)
            for c in range(40) for t in range(rng.randint(1, 9))]
    got = {r.conv_id: r for r in conversation_digests(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, tree int")).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert len(got) == 40
    for c, r in got.items():
        turns = [(role, text or "") for conv, _, role, text, _ in rows if conv == c]
        learnt = "".join(text for role, text in turns if role == "assistant")
        assert (r.n_turns, r.turns_sha256) == (len(turns), digest("".join(f"{a}\n{b}\n" for a, b in turns)))
        assert (r.loss_chars, r.loss_sha256) == (len(learnt), digest(learnt))


def test_repeated_and_missing_turns_all_stay(spark):
    rows = [(1, 0, "user", "b"), (1, 0, "user", "a"), (1, 0, "user", "a"), (1, None, None, None)]
    found = as_replies(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert [(r.id, r.parent, r.text) for r in found.orderBy("id").collect()] == [
        (1, None, None), (2, 1, "a"), (3, 2, "a"), (4, 3, "b")]
