import random

from transitlens.llm.spelling_variants import spelling_variants


def differ_by_one(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def grouped_plainly(n):
    """Every word compared with every other."""
    near = {w: [v for v in n if differ_by_one(v, w)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 5 * n[w] else None
    out = []
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        out.append((w, form[w], root, n[w], len(near[w]), n.get(form[w])))
    return sorted(out)


def test_variants_equal_comparing_all_words(spark):
    draw = random.Random(2)
    # Few letters, so that many words are near each other and letters repeat.
    words = {"".join(draw.choices("aabé", k=draw.choice([6, 7, 8]))) for _ in range(250)}
    n = {w: draw.choice([5, 6, 30, 150, 800]) for w in words} | {"z" * 3000: 5, "z" * 2999: 25}
    docs = [(w.replace("a", "A", 1) + "1 ") * k for w, k in n.items()] + [None, "", "short rarely"]
    table = spark.createDataFrame([(t, 1) for t in docs], "text string, n int")
    assert sorted(map(tuple, spelling_variants(table).collect())) == grouped_plainly(n)


def test_forms_are_followed_to_the_last(spark):
    n = {"chainaaaaa": 5, "chainaaaab": 25, "chainaaabb": 125, "chainaabbb": 625}
    table = spark.createDataFrame([((w + " ") * k,) for w, k in n.items()], "text string")
    found = {r["word"]: (r["form"], r["root"]) for r in spelling_variants(table).collect()}
    assert found["chainaaaaa"] == ("chainaaaab", "chainaabbb") and found["chainaabbb"] == (None, "chainaabbb")
    assert spelling_variants(table.limit(0)).collect() == []
