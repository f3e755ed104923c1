import math
import random
from collections import Counter

import pytest

from transitlens.llm import lexical_search
from transitlens.llm.lexical_search import search, terms


def ranked_plainly(docs, items, top):
    """Every document scored for every item."""
    counts = {i: Counter(terms(t)) for i, t in docs}
    n = sum(bool(c) for c in counts.values())
    total = sum(sum(c.values()) for c in counts.values())
    out = []
    for item, text in items:
        scores = []
        for doc, c in counts.items():
            m = 25 + 75 * sum(c.values()) * n // max(total, 1)
            score = 0
            for term in terms(text):
                held = sum(term in other for other in counts.values())
                score += math.floor(1000 * math.log((2 * n + 2) / (2 * held + 1))) * (10**9 * c[term] // (1000 * c[term] + 8 * m))
            scores += [(-score, doc)] if score > 0 else []
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("block", [1 << 15, 7])
def test_ranking_equals_scoring_everything(spark, monkeypatch, block):
    monkeypatch.setattr(lexical_search, "BLOCK_DOCUMENTS", block)
    draw = random.Random(4)
    words = [f"w{i}" for i in range(90)] + ["Über", "naïve"]
    docs = [(i, " ".join(draw.choices(words, [1 / (k + 1) for k in range(92)], k=draw.choice([0, 3, 20, 200])))) for i in range(150)]
    docs += [(150, None), (151, docs[3][1]), (152, docs[3][1]), (153, "...")]
    # The second item has more terms than a machine word has bits; the last share no term with any document.
    items = [(1, "W1 w2, w2; w80 über"), (2, " ".join(words)), (3, docs[3][1]), (4, None), (5, "absent"), (6, "")]
    table = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "'x' AS rank", "1 AS item_id").repartition(3)
    found = search(table, spark.createDataFrame(items, "item_id long, text string"), top=5)
    assert sorted(map(tuple, found.collect())) == ranked_plainly(docs, items, 5)


def test_small_query_blocks_change_nothing_and_empty_tables_give_nothing(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "a b c"), (2, "b c c"), (None, "a")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "a"), (7, "c"), (8, "b b")], "item_id long, text string")
    whole = sorted(map(tuple, search(docs, items).collect()))
    monkeypatch.setattr(lexical_search, "QUERY_BYTES", 1)
    assert sorted(map(tuple, search(docs, items).collect())) == whole and len(whole) == 5
    assert search(docs.limit(0), items).collect() == search(docs, items.limit(0)).collect() == []
