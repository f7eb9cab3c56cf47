"""Repeated line runs against a search from every place to every earlier place."""

from __future__ import annotations

import random

from lodgeflow.llm.repeated_lines import delete_repeated_runs
from tests.llm.rows import ODD, documents, prose


def by_search(rows: list[tuple], min_words: int) -> dict:
    """Runs are sought among the lines with a word; blank lines between two deleted neighbours go too."""
    whole = {i: t.split("\n") for i, t in rows}
    filled = {i: [k for k, x in enumerate(lines) if x.split()] for i, lines in whole.items()}
    texts = sorted((i, [whole[i][k] for k in places]) for i, places in filled.items())
    places = [(d, i) for d, (_, lines) in enumerate(texts) for i in range(len(lines))]
    out = {}
    for d, (doc, lines) in enumerate(texts):
        gone = set()
        for i in range(len(lines)):
            best = 0
            for e, j in places:
                if (e, j) >= (d, i):
                    break
                n, other = 0, texts[e][1]
                while i + n < len(lines) and j + n < len(other) and lines[i + n] == other[j + n]:
                    n += 1
                best = max(best, n)
            if sum(len(x.split()) for x in lines[i:i + best]) >= min_words:
                gone.update(range(i, i + best))
        at = filled[doc]
        lost = {k for i in gone for k in range(at[i], at[i + 1] if i + 1 in gone else at[i] + 1)}
        out[doc] = "\n".join(x for k, x in enumerate(whole[doc]) if k not in lost), len(lost)
    return out


def test_matches_search(spark):
    rng, pool = random.Random(2), [prose(i, 4) for i in range(12)] + ["", " "]
    rows = [(i, "\n".join(rng.choices(pool, k=rng.randrange(1, 25)))) for i in range(25)]
    rows += [(50, rows[3][1]), (51, "new first line\n" + rows[4][1] + "\nnew last line")]
    got = {r["doc_id"]: (r["text"], r["deleted_lines"]) for r in delete_repeated_runs(spark, documents(spark, rows), min_words=8).collect()}
    assert got == by_search(rows, 8)


def test_two_copies_with_uneven_lines_go_whole(spark):
    uneven = "\n".join([prose(20, 25), prose(21, 3), prose(22, 25)])
    short = "\n".join(prose(30 + i, 3 + i % 2) for i in range(15))
    rows = [(1, uneven), (2, "a new start\n" + uneven), (3, short), (4, short + "\na new end")]
    got = {r["doc_id"]: r["text"] for r in delete_repeated_runs(spark, documents(spark, rows)).collect()}
    assert got == {1: uneven, 2: "a new start", 3: short, 4: "a new end"}


def test_blank_lines_do_not_end_a_run(spark):
    parts = [prose(60 + i, 20) for i in range(3)]
    rows = [(1, "\n\n".join(parts)), (2, "a new start\n\n" + "\n \n\n".join(parts) + "\n\na new end")]
    got = {r["doc_id"]: (r["text"], r["deleted_lines"]) for r in delete_repeated_runs(spark, documents(spark, rows)).collect()}
    assert got == {1: (rows[0][1], 0), 2: ("a new start\n\n\na new end", 7)}


def test_uneven_lines_match_search(spark):
    rng, pool = random.Random(5), [prose(i, 1 + 3 * i % 11) for i in range(30)]
    rows = [(i, "\n".join(rng.choices(pool, k=rng.randrange(1, 30)))) for i in range(20)]
    rows += [(50 + i, "\n".join(rows[i][1].split("\n")[i % 3:] + rng.choices(pool, k=4))) for i in range(12)]
    got = {r["doc_id"]: (r["text"], r["deleted_lines"]) for r in delete_repeated_runs(spark, documents(spark, rows)).collect()}
    assert got == by_search(rows, 30)


def test_odd_rows_and_columns_stay(spark):
    passage = prose(9, 60)
    docs = documents(spark, [*ODD, (1, "Start.\n" + passage), (2, passage + "\nother end"), (3, prose(4, 60))])
    out = delete_repeated_runs(spark, docs)
    assert out.columns == [*docs.columns, "deleted_lines"] and out.count() == docs.count()
    texts = {r["doc_id"]: r["text"] for r in out.collect()}
    assert texts[1] == "Start.\n" + passage and texts[2] == "other end" and texts[3] == prose(4, 60)
    assert all(texts[i] == t for i, t in ODD)
